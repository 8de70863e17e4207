"""Made-up, labelled examples of credentials in texts and of what only looks like them.

No value here was ever a real credential: all are drawn at random, then set into
places written by hand. A label tells how the value was made and where it stands,
so it doesn't depend on the features that the filter of findings learns from.
"""

from __future__ import annotations

import random
import string
from typing import NamedTuple

#: Values drawn for each place and kind.
DRAWS = 8
SEED = 10

#: Kinds of values, then a place for them.
SECRET_PLACES = """
hex key base issued | token = "{}"
hex key base pass | password = "{}"
hex key pass | PASSWORD={}
hex key base | api_key = '{}'
hex key base issued | export SERVICE_TOKEN={}
hex key pass | {{"user":"me","db_password":"{}","port":1}}
hex key base | {{"client_id":"web","client_secret":"{}"}}
hex key | https://site.test/?user=me&token={}
hex key pass | https://site.test/?pwd={}&page=2
hex key base jwt | Authorization: Bearer {}
hex key base jwt | curl -H "Authorization: Bearer {}" https://site.test/v1
hex key base | secret: {}
hex key base pass | the secret is secret="{}" as they said
key base issued | aws_secret_access_key = {}
hex key pass | my_long_database_password: {}.
hex key base issued | auth_token => '{}',
hex key base | config.api_key := "{}"
hex key pass | mysql --user=root --password={} shop
hex key base issued jwt | const accessToken = "{}";
hex key base | private_key="{}"
hex key pass | login: admin password: {}
hex key pass | passwd = '{}' # old one
hex key issued | HOST=x;service_access_token={};PORT=1
issued | the key {} was left in the notes
issued | use {} for now
issued | {}
hex key base | set credential="{}" and go on
jwt | token="{}"
"""

OTHER_PLACES = """
word number name | they wrote {} in the text
word number name | {}
word number name | and then "{}" was said
word | the {}, which is long
word number | TOTAL {} OF ALL
number | card {} was used for the order
number | order = {}
number | call 0049 {} now
hex | commit {} fixed the build
hex | sha256: {}
hex | md5sum {} file.txt
hex | the checksum {} of the archive
hex uuid | https://site.test/items/{}/view
hex uuid name | see https://site.test/{}.html for more
uuid | request {} failed after two tries
uuid | id = "{}"
name | import {} from here
name | class {} extends Base
name | call {}() first
name word | name = "{}"
path | open {} to read it
path | the file {} is missing
path | path = "{}"
path | cp {} /tmp
plain | password: {} and so on
plain | token = {}
plain | the secret: {} people know it
plain | password = "{}"
plain | api_key: {}
name word | token = {}
name word | secret: {} is what it was called
name | password = {}(user)
number | the token: {} of them were sold
"""

_PARTS = "over under inter trans form port struct ation ment able hand book work shop light house water land ship ness".split()
_PLAIN = "the none null required optional string changeme yes no hidden empty unknown value text here is never".split()


class Example(NamedTuple):
    place: int
    text: str
    value: str
    label: float


def _drawn(rng: random.Random, kind: str) -> str:
    """A random value of one kind."""
    run = lambda signs, low, high: "".join(rng.choices(signs, k=rng.randint(low, high)))
    both, digits = string.ascii_letters + string.digits, string.digits
    parts = lambda: rng.choices(_PARTS, k=rng.randint(4, 6))
    if kind == "hex":
        return run("0123456789abcdef", *[rng.choice([32, 40, 64])] * 2)
    if kind == "key":
        return run(both, 18, 40) + run(digits, 1, 1)
    if kind == "base":
        return run(both + "+/", 22, 62) + run(digits, 1, 1) + "=" * rng.randint(0, 2)
    if kind == "pass":
        return run(string.ascii_letters, 4, 8) + run("!&%$#@", 0, 1) + run(digits, 1, 3) + run(string.ascii_letters, 0, 3)
    if kind == "issued":
        upper = string.ascii_uppercase + digits
        return rng.choice(["AKIA" + run(upper, 16, 16), "ghp_" + run(both, 36, 36), "glpat-" + run(both, 20, 20), "sk_live_" + run(both, 24, 24)])
    if kind == "jwt":
        return f"eyJ{run(both, 30, 34)}.eyJ{run(both, 50, 90)}.{run(both + '-_', 43, 43)}"
    if kind == "uuid":
        return "-".join(run("0123456789abcdef", size, size) for size in (8, 4, 4, 4, 12))
    if kind == "number":
        return run(digits, 16, 20)
    if kind == "word":
        return rng.choice([str.lower, str.title, str.upper])("".join(parts()))
    if kind == "name":
        return rng.choice(["_".join(parts()), "".join(map(str.title, parts()))]) + run(digits, 0, 1)
    if kind == "path":
        return "/" + "/".join(parts()) + rng.choice(["", ".txt", "/v2"])
    return rng.choice(_PLAIN)


def examples(draws: int = DRAWS) -> list[Example]:
    """``draws`` texts for each place and kind, a few of them in capitals; the same list every time."""
    rng, made = random.Random(SEED), []
    places = [(line, label) for label, lines in ((1.0, SECRET_PLACES), (0.0, OTHER_PLACES)) for line in lines.strip().splitlines()]
    for number, (line, label) in enumerate(places):
        kinds, place = line.split(" | ", 1)
        for kind in kinds.split() * draws:
            value = _drawn(rng, kind)
            capitals = str.upper if rng.random() < 0.1 and kind not in ("issued", "jwt") else str
            made.append(Example(number, capitals(place.format(value)), capitals(value), label))
    return made
