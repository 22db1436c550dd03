"""Table of word rules for the urls of gambling, adult, pharmacy, advertising, tracking and spam pages.

Each row has a part of the url, a verdict and entries separated by commas. An
entry of several words fits them in this order with only punctuation between;
``*`` at an end lets the name go on there. Entries that allow are exceptions: they
are longer than the word they except, and the longest fitting entry decides.
"""

from __future__ import annotations

WORD_RULES = [
    # Gambling
    ("host", "block", "casino, casinos, *casino*, bet, bets, betting, *sportsbetting*, sportsbet, sportsbook, *sportsbook*, bookmaker, bookmakers, bookie, bookies"),
    ("host", "block", "gambling, gamble, poker, *poker, roulette, blackjack, baccarat, jackpot, jackpots, slots, bingo, lottery, lotto, wager, wagering"),
    ("host", "block", "bet365, betfair, betway, bwin, unibet, 1xbet, 22bet, betano, pokerstars, draftkings, fanduel"),
    ("path", "block", "online casino, online casinos, casino bonus, free bets, free spins, sports betting, online poker, online slots"),
    ("host", "allow", "gambling help, gambling addiction, gambling commission, problem gambling, stop gambling, gamblers anonymous"),
    # Adult
    ("host", "block", "adult, adults, porn, porno, *porn, porn*, xxx, *xxx, sex, sexy, sexcam, sexcams, nude, nudes, naked, erotic, erotica, hentai, escorts, milf, nsfw"),
    ("host", "block", "xvideos, xnxx, xhamster, redtube, youporn, chaturbate, onlyfans, livejasmin, stripchat"),
    ("path", "block", "porn, porno, xxx, hentai, adult videos, adult video, free sex, sex cam, sex cams, sex videos"),
    ("host", "allow", "adult education, adult learning, adult literacy, adult care, adult social care, adult health, young adult, young adults, sex education, safe sex, pornic"),
    # Pharmacy
    ("host", "block", "pill, pills, viagra, *viagra*, cialis, levitra, kamagra, tramadol, xanax, phentermine, steroids, rx meds, cheap meds, online pharmacy, cheap pharmacy"),
    ("host", "block", "canadian pharmacy, discount pharmacy, pharmacy online, discount drugs, cheap drugs"),
    ("path", "block", "buy viagra, cheap viagra, buy cialis, cheap cialis, cheap pills, diet pills, buy tramadol, buy xanax, online pharmacy"),
    # Advertising
    ("host", "block", "ads, adserver, adservers, *adserver*, adserv, adservice, adservices, adclick, adclicks, adsystem, advertising, banners, popads, popunder, sponsored"),
    ("host", "block", "doubleclick, googlesyndication, googleadservices, googletagservices, adnxs, adsrvr, adform, criteo, taboola, outbrain, pubmatic, rubiconproject, openx"),
    ("path", "block", "ads js, ads banner, ads banners, ads gif, adserver, adservers, adserv, adclick, adclicks, adframe, adframes, adview, ad banner, ad banners, banner ad, banner ads, pagead, popads, popunder"),
    # Tracking
    ("host", "block", "adtrack, adtracker, clicktrack, clicktracker, click track, click tracking, clicktracking, web beacon, web beacons"),
    ("host", "block", "google analytics, googletagmanager, scorecardresearch, quantserve, hotjar, mixpanel, statcounter, chartbeat, omtrdc, demdex"),
    ("path", "block", "pixel gif, pixel png, beacon gif, track gif, tracking gif, tracker gif, tracking pixel, track pixel, track click, clicktrack, web beacon, utm gif"),
    # Spam
    ("host", "block", "spam, spammer, link farm, link farms, content farm, buy backlinks, cheap backlinks, buy followers, free followers, payday loan, payday loans, replica watches, warez, keygen"),
    ("path", "block", "buy backlinks, buy followers, payday loans, replica watches, warez, keygen"),
    ("host", "allow", "anti spam, no spam, stop spam, report spam, spam filter, spam filters, spam check"),
]
