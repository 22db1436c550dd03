"""A 14-report feed whose results are worked out by hand.

Fields: time_s, vid, speed, xway, lane, dir, seg, pos. Lines are in arrival
order. They pin down: counts across expressways, a vehicle reported twice,
the first report's time as label, truncation of 95.5 to 95, a speed equal to
the limit excluded, inclusive segment bounds, 59 s and 60 s in different
windows, expressway changes inside one vehicle's group, same-second ties
broken by arrival, 80.5 tying with 80 (lowest vid wins), and an empty hour.
"""

GOLDEN_LINES = [
    "10,7,60,1,4,0,5,26400",
    "10,3,95,0,1,0,5,26500",
    "40,3,96,0,4,0,5,27000",
    "40,9,90,0,2,0,4,21200",
    "59,8,99,2,1,0,6,31700",
    "60,9,91,0,2,0,4,21900",
    "70,7,61,2,4,1,5,26900",
    "80,5,100,0,1,1,6,31800",
    "90,6,100,0,1,0,7,37000",
    "3599,2,40,3,4,0,9,47600",
    "3600,4,80,2,4,1,5,26450",
    "3600,1,80,0,4,0,5,26460",
    "3630,1,81,0,1,0,5,27900",
    "10800,3,92,1,3,0,5,26410",
]

# window_start first, then the query's own columns.
EXIT_LANE_COUNTS = {(0, 10, 1, 4, 4), (3600, 3600, 2, 4, 2)}
SPEEDING_90_SEG_4_6_WINDOW_60 = {(0, 10, 0, 3, "[3-3-8]"), (60, 60, 0, 1, "[9]"), (10800, 10800, 1, 1, "[3]")}
VEHICLE_AVG_SPEED_SEG_5 = {(0, 3, 0, 95), (0, 7, 1, 60), (3600, 1, 0, 80), (3600, 4, 2, 80), (10800, 3, 1, 92)}
FASTEST_VEHICLE_SEG_5 = {(0, 3, 0, 95), (3600, 1, 0, 80), (10800, 3, 1, 92)}


def golden_reports(spark, lines=None):
    """The feed as a report DataFrame; ``seq`` (and ``report_id``) is the line's position."""
    rows = []
    for i, line in enumerate(lines or GOLDEN_LINES):
        t, vid, speed, xway, lane, d, seg, pos = (int(x) for x in line.split(","))
        rows.append((i + 1, i + 1, t, vid, speed, xway, lane, d, seg, pos))
    return spark.createDataFrame(
        rows, "seq bigint, report_id bigint, time_s int, vid int, speed int, xway int, lane int, dir int, seg int, pos int")
