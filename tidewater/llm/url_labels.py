"""Labelled URLs to train a URL filter on, built from word lists.

Hosts are made of a word that tells what a site is about and a neutral one. Neutral words, top
level domains and paths are spread alike over both labels, so that only the topic counts.
"""

from __future__ import annotations

from itertools import cycle

UNWANTED = {
    "gambling": "casino poker slots roulette betting jackpot bingo blackjack bets gamble lottery wager",
    "adult": "porn xxx sex nude escort webcam erotic hentai milf adult fetish hookup",
    "pills": "viagra cialis pills steroid norx levitra tramadol xanax meds kamagra",
    "scams": "payday quickcash getrich forex doubler loans giveaway prizes easymoney binary",
    "fakes": "replica knockoff fakeid counterfeit diploma imitation",
    "piracy": "warez torrent keygen cracked serials nulled",
    "advertising": "adserver tracker popunder banner affiliate clicks adclick pixel ads telemetry",
    "link farms": "backlinks linkfarm seo spam doorway traffic",
}
WANTED = (
    "bank library museum news weather recipes school university health clinic travel hotel music sport football forum "
    "docs wiki garden cars jobs chess books film theatre photo science nature council history shoes clothes furniture "
    "coffee bakery kitchen cycling hiking train airport harbour ferry insurance dentist hospital pharmacy medicine "
    "charity church parish village town maps guide data code software linux python hardware radio podcast journal "
    "magazine essays poetry language grammar dictionary maths physics biology chemistry research institute academy "
    "kids toys games puzzle craft knitting painting gallery design fashion jewellery watches farm dogs cats birds fish "
    "energy solar water climate law court police tax pension housing estate builders plumber electric tools adults "
    "education essex sussex middlesex scunthorpe analysis therapist classic passage assets address class track "
    "download reader thread reading northern station nation action weekly daily evening notes stories letters"
).split()
NEUTRAL = (
    "online best free cheap buy shop club my world top live the our home first good new city land store center group "
    "zone hub point net web info plus pro red blue north star day time life easy fast big one"
).split()
DOMAINS = ["com", "net", "org", "info", "co.uk", "de", "fr", "es", "io", "eu"]
PATHS = ["", "/", "/index.html", "/en/", "/fr/page", "/de/start", "/es/inicio", "/about", "/login", "/item/{n}", "/{n}.html", "/a/{n}/b", "/2021/{n}"]


def labelled_urls(copies: int = 8) -> list[tuple[str, int]]:
    """(url, block) pairs, with 1 for sites to block.

    There are ``copies`` per wanted topic word, and twice as many per unwanted one, as these are
    fewer. Sites of neutral words alone are wanted.
    """
    neutral, domains, paths = cycle(NEUTRAL), cycle(DOMAINS), cycle(PATHS)
    shapes = ["{word}-{other}", "{other}-{word}", "{word}{other}", "{other}{word}", "www.{word}", "{word}.{other}"]
    topics = [(word, 1) for words in UNWANTED.values() for word in words.split()] + [(word, 0) for word in WANTED + NEUTRAL]
    urls = []
    for place, (word, block) in enumerate(topics):
        for copy in range(copies * (1 + block)):
            host = shapes[(place + copy) % len(shapes)].format(word=word, other=next(neutral))
            path = next(paths).format(n=place * 37 % 1000 + copy)
            urls.append((f"https://{host}.{next(domains)}{path}", block))
    return urls
