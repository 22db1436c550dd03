"""Query plans: the traffic queries and their runnable forms over tables."""
