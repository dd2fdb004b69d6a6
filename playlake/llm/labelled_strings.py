"""Labelled strings from which the character models of the secret scan start.

Random strings are drawn evenly from every alphabet that keys and tokens are
usually written in. Ordinary ones are words joined as in identifiers, file paths
and addresses, plain numbers, ruled lines and genetic sequences. Both lists are the same on every call.
"""

from __future__ import annotations

import random
import string

ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper-case hex": "0123456789ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.ascii_lowercase + string.digits,
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "URL-safe base64": string.ascii_letters + string.digits + "-_",
}
WORDS = (
    "about above access account action active address after again all and another answer application archive area array article "
    "available background base before begin between block body bottom buffer build button cache call cell change channel character "
    "check child class clean client close code collection color column command comment common component config connection content "
    "context control copy count country create current customer data database date default delete description design detail device "
    "different directory display document domain download driver early element email empty enable end engine error event every "
    "example execute export family feature field file filter find first folder following font form format found from function game "
    "general get global government group handler have header height help history house http https image import important include "
    "index information init input insert instance integer interface internal invalid item java join key kind know label language "
    "large last layout length level library light line link list little load local location long main make manager map market "
    "master match maximum member memory message method middle minimum model module money month more name network never new next "
    "node normal number object offset open operation option order other output owner package page parameter parent part path people "
    "person place player point policy position present previous price process product profile program project property provider "
    "public query question queue range read record reference region release remove report request research resource response "
    "result return review right river role root rule sample schema school screen script search section select send sequence server "
    "service session set should show simple single size sort source special stage standard start state static station status "
    "storage store stream street string structure style summary support switch system table target task template test text that "
    "their there thing this thread three through time title together total transaction tree type under unique update upload user "
    "valid value version very video view visible water week weight which while white widget width window with word work world "
    "would wrapper write year young zero "
    "avec aussi autre avant beaucoup chose comme dans depuis entre encore faire gouvernement jamais leur "
    "maintenant notre nouveau pendant personne plusieurs pour premier question sans toujours travail "
    "aber auch andere arbeit bundes deutsch durch einer entwicklung freiheit gesellschaft gemeinschaft geschichte haben immer jahr "
    "keine leben mehr menschen nicht oder regierung schule sein verbindung versicherung werden "
    "wirtschaft wissenschaft zeit zwischen "
    "ahora algunos antes ciudad como cuando desarrollo desde donde entonces gobierno hacer hasta historia lugar mientras mismo "
    "mucho mundo nosotros nuestro para persona porque primero siempre sobre sociedad tiempo todos trabajo universidad vida"
).split()


def random_strings(each: int = 300) -> list[str]:
    """``each`` strings of 16 to 64 characters from every alphabet."""
    pick = random.Random(1)
    return ["".join(pick.choices(letters, k=pick.randint(16, 64))) for letters in ALPHABETS.values() for _ in range(each)]


def ordinary_strings(each: int = 600) -> list[str]:
    """``each`` strings of every way to join words, and as many plain numbers, ruled lines and genetic sequences."""
    pick = random.Random(2)
    joins = (
        "_".join, "-".join, "/".join, "".join,
        lambda w: "_".join(w).upper(),
        lambda w: "".join(x.capitalize() for x in w),
        lambda w: w[0] + "".join(x.capitalize() for x in w[1:]),
        lambda w: "/" + "/".join(w) + f"/{pick.randint(1, 2030)}",
        lambda w: "-".join(w) + f"-{pick.randint(1, 99)}",
        lambda w: f"{pick.randint(1990, 2030)}-{pick.randint(1, 12):02}-{pick.randint(1, 28):02}-" + "_".join(w),
    )
    joined = [join(pick.choices(WORDS, k=pick.randint(3, 6))) for join in joins for _ in range(each)]
    numbers = ["".join(pick.choices(string.digits, k=pick.randint(16, 24))) for _ in range(each)]
    lines = [pick.choice(("-", "_", "=", "+", "/", "-+", "_-")) * pick.randint(16, 40) for _ in range(each)]
    return joined + numbers + lines + ["".join(pick.choices("ACGT", k=pick.randint(16, 60))) for _ in range(each)]
