"""Licence signatures: hand-written patterns over folded text (lower-case words joined by single spaces).

Each line of ``_WRITTEN`` is ``label | keywords | priority | pattern``. Every
match of the pattern holds one of the keywords as a word of its own, so a text
without them needs no look at the pattern. A higher priority wins where detections overlap:
9 for a licence's own wording, 7 for a full name with version, 5 for a full
name, 3 for a short name in a licensing phrase, 1 for a bare hint. Families
whose names differ only by version or element are built from parameters below.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product


@dataclass(frozen=True)
class Rule:
    label: str
    keywords: tuple[bytes, ...]
    priority: int
    pattern: re.Pattern[bytes]


_WRITTEN = r"""
mit | mit | 3 | under (?:the )?(?:terms of the )?mit licen[sc]e
mit | mit | 3 | mit licensed
mit | mit | 3 | licen[sc]e mit
mit | mit | 5 | the mit licen[sc]e
mit | mit | 7 | spdx license identifier mit
mit | sublicense | 9 | to use copy modify merge publish distribute sublicense and or sell copies of the software
mit | permission | 9 | permission is hereby granted free of charge to any person obtaining a copy
mit-0 | mit | 7 | mit no attribution
x11 | x11 | 5 | x11 licen[sc]e
x11 | consortium | 7 | name of the x consortium shall not be used in advertising
isc | isc | 5 | isc licen[sc]e
isc | isc | 7 | spdx license identifier isc
isc | permission | 9 | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd | 0bsd | 5 | 0bsd
0bsd | bsd | 7 | (?:bsd zero clause|zero clause bsd)
bsd-2-clause | bsd freebsd | 7 | (?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd licen[sc]e)
bsd-3-clause | bsd | 7 | (?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd licen[sc]e|modified bsd)
bsd-3-clause | endorse | 9 | neither the name of .{1,80}? nor the names of its contributors may be used to endorse
bsd-4-clause | bsd | 7 | (?:bsd 4 clause|4 clause bsd|original bsd licen[sc]e)
bsd-4-clause | advertising | 9 | all advertising materials mentioning features or use of this software must display
bsd | bsd | 3 | (?:under (?:the |a )?)?bsd (?:style )?licen[sc]e
bsd | redistribution | 9 | redistribution and use in source and binary forms with or without modification are permitted
apache-1.0 | apache | 7 | apache (?:software )?licen[sc]e (?:version |v ?)?1 0
apache-1.1 | apache | 7 | apache (?:software )?licen[sc]e (?:version |v ?)?1 1
apache-2 | apache | 7 | apache (?:software )?licen[sc]e (?:version |v ?)?2(?: 0)?
apache-2 | apache | 7 | apache 2 0
apache-2 | apache | 9 | licensed under the apache license version 2 0 the license
apache-2 | apache | 7 | apache org licenses license 2 0
apache | apache | 3 | apache (?:software )?licen[sc]e
mpl-1.0 | mozilla | 7 | mozilla public licen[sc]e (?:version |v ?)?1 0
mpl-1.1 | mozilla | 7 | mozilla public licen[sc]e (?:version |v ?)?1 1
mpl-2.0 | mozilla | 7 | mozilla public licen[sc]e (?:version |v ?)?2 0
mpl-2.0 | mozilla | 9 | this source code form is subject to the terms of the mozilla public license v 2 0
mpl | mozilla | 5 | mozilla public licen[sc]e
epl-1.0 | eclipse | 7 | eclipse public licen[sc]e (?:version |v ?)?1 0
epl-2.0 | eclipse | 7 | eclipse public licen[sc]e (?:version |v ?)?2 0
epl | eclipse | 5 | eclipse public licen[sc]e
edl-1.0 | eclipse | 7 | eclipse distribution licen[sc]e
cddl-1.0 | cddl | 5 | cddl(?: version 1 0| v ?1 0| 1 0)?
cddl-1.0 | distribution | 7 | common development and distribution licen[sc]e
cpl-1.0 | common | 7 | common public licen[sc]e
ipl-1.0 | ibm | 7 | ibm public licen[sc]e
eupl-1.1 | eupl | 7 | eupl (?:version |v ?)?1 1
eupl-1.2 | eupl | 7 | eupl (?:version |v ?)?1 2
eupl | european | 5 | european union public licen[sc]e
osl-3.0 | open | 7 | open software licen[sc]e (?:version |v ?)?3 0
afl-3.0 | academic | 7 | academic free licen[sc]e
artistic-1.0 | artistic | 7 | artistic licen[sc]e (?:version |v ?)?1 0
artistic-2.0 | artistic | 7 | artistic licen[sc]e (?:version |v ?)?2 0
artistic | artistic | 5 | artistic licen[sc]e
perl | perl | 7 | under the same terms as perl itself
python-2.0 | python psf | 7 | (?:python software foundation licen[sc]e|psf licen[sc]e)
ruby | ruby | 5 | ruby licen[sc]e
php-3.0 | php | 7 | php licen[sc]e (?:version |v ?)?3 0
php-3.01 | php | 7 | php licen[sc]e (?:version |v ?)?3 01
php | php | 5 | php licen[sc]e
zlib | zlib | 5 | zlib(?: libpng)? licen[sc]e
zlib | misrepresented | 9 | the origin of this software must not be misrepresented
libpng | libpng | 5 | libpng licen[sc]e
bsl-1.0 | boost | 7 | boost software licen[sc]e
ncsa | ncsa | 7 | (?:university of illinois )?ncsa open source licen[sc]e
unlicense | unlicense | 5 | the unlicense
unlicense | unencumbered | 9 | this is free and unencumbered software released into the public domain
wtfpl | wtfpl | 5 | wtfpl
wtfpl | fuck | 7 | do what the fuck you want to public licen[sc]e
beerware | beerware | 5 | beerware
beerware | beer | 7 | you can buy me a beer in return
public-domain | domain | 5 | (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain | domain | 5 | (?:is|are) in the public domain
public-domain | domain | 7 | public domain dedication
openssl | openssl | 7 | openssl licen[sc]e
ssleay | ssleay | 7 | ssleay licen[sc]e
postgresql | postgresql | 7 | postgresql licen[sc]e
curl | curl | 7 | curl licen[sc]e
icu | icu | 7 | icu licen[sc]e
unicode | unicode | 7 | unicode (?:license|terms of use|inc license agreement)
w3c | w3c | 7 | w3c software (?:notice and |and document )?licen[sc]e
ofl-1.1 | sil | 7 | sil open font licen[sc]e
ofl-1.1 | font | 5 | open font licen[sc]e
vim | vim | 5 | vim licen[sc]e
tcl | tcl | 5 | tcl tk licen[sc]e
zpl-2.1 | zope | 7 | zope public licen[sc]e
qpl-1.0 | public | 7 | q public licen[sc]e
sleepycat | sleepycat | 7 | sleepycat (?:public )?licen[sc]e
ms-pl | microsoft | 7 | microsoft public licen[sc]e
ms-rl | microsoft | 7 | microsoft reciprocal licen[sc]e
upl-1.0 | permissive | 7 | universal permissive licen[sc]e
mulan-2.0 | mulan | 7 | mulan (?:psl|permissive software licen[sc]e) v ?2
blueoak-1.0.0 | oak | 7 | blue oak model licen[sc]e
hippocratic | hippocratic | 7 | hippocratic licen[sc]e
json | evil | 9 | the software shall be used for good not evil
sspl-1.0 | side | 7 | server side public licen[sc]e
busl-1.1 | business | 7 | business source licen[sc]e
elastic-2.0 | elastic | 7 | elastic licen[sc]e (?:version |v ?)?2 0
elastic | elastic | 5 | elastic licen[sc]e
commons-clause | commons | 7 | commons clause licen[sc]e condition
polyform-noncommercial | polyform | 7 | polyform noncommercial licen[sc]e
polyform-small-business | polyform | 7 | polyform small business licen[sc]e
odbl-1.0 | database | 7 | (?:odc )?open database licen[sc]e
odc-by-1.0 | attribution | 7 | open data commons attribution licen[sc]e
pddl-1.0 | commons | 7 | open data commons public domain dedication
cdla-permissive | permissive | 7 | community data licen[sc]e agreement permissive
cdla-sharing | sharing | 7 | community data licen[sc]e agreement sharing
ogl-uk-3.0 | government | 7 | open government licen[sc]e
openrail | openrail | 5 | (?:creativeml )?openrail m?
openrail | responsible | 7 | responsible ai licen[sc]e
llama | llama | 7 | llama (?:2|3|3 1|3 2|3 3)? ?community licen[sc]e
gfdl-1.1 | documentation | 7 | gnu free documentation licen[sc]e (?:version |v ?)?1 1
gfdl-1.2 | documentation | 7 | gnu free documentation licen[sc]e (?:version |v ?)?1 2
gfdl-1.3 | documentation | 7 | gnu free documentation licen[sc]e (?:version |v ?)?1 3
gfdl | documentation | 5 | gnu free documentation licen[sc]e
cc0-1.0 | cc0 | 7 | cc0(?: 1 0)?(?: universal)?
cc0-1.0 | creative | 7 | creative commons (?:zero|public domain dedication)
cc | creative | 3 | creative commons licen[sc]e
all-rights-reserved | reserved | 5 | all rights reserved
proprietary | proprietary | 5 | (?:proprietary and confidential|confidential and proprietary)
proprietary | prohibited | 7 | unauthorized (?:copying|use|reproduction) (?:or distribution )?(?:of this (?:file|software|document) )?(?:via any medium )?is strictly prohibited
proprietary | permission | 5 | without (?:the )?(?:prior |express )+written permission of
"""

_GNU = {"gpl": "general public", "lgpl": "(?:lesser|library) general public", "agpl": "affero general public"}
_GNU_VERSIONS = {"gpl": ("1", "2", "3"), "lgpl": ("2", "2 1", "3"), "agpl": ("1", "3")}
_CC_ELEMENTS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(?:ative)?s?(?: works)?",
    "by-nc": "attribution non ?commercial",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?",
}
_CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")


def _gnu() -> list[tuple[str, str, int, str]]:
    rules = []
    for short, name in _GNU.items():
        word = "affero" if short == "agpl" else "general"
        rules.append((short, word, 5, f"(?:gnu )?{name} licen[sc]e"))
        rules.append((short, short, 3, f"(?:gnu )?{short}(?: licen[sc]e)?"))
        for version in _GNU_VERSIONS[short]:
            label = f"{short}-{version.replace(' ', '.')}"
            number = version if " " in version else f"{version}(?: 0)?"
            rules.append((label, word, 7, f"(?:gnu )?{name} licen[sc]e (?:as published by the free software foundation )?(?:either )?(?:version |v ?){number}"))
            rules.append((f"{label}-or-later", word, 9, f"{name} licen[sc]e (?:.{{0,60}}? )?(?:version |v ?){number} (?:of the license )?or (?:at your option )?any later version"))
            rules.append((label, short, 5, f"(?:gnu )?{short} (?:version |v ?)?{number}(?: only)?"))
            rules.append((f"{label}-or-later", short, 7, f"(?:gnu )?{short} (?:version |v ?)?{number} or later"))
            rules.append((label, f"{short}v{version.split()[0]}", 5, f"{short}v{number}"))
    return rules


def _creative_commons() -> list[tuple[str, str, int, str]]:
    rules = []
    for element, name in _CC_ELEMENTS.items():
        short = element.replace("-", " ")
        rules.append((f"cc-{element}", "cc", 5, f"cc {short}"))
        rules.append((f"cc-{element}", "creative", 7, f"creative commons {name}"))
        rules.append((f"cc-{element}", "creativecommons", 7, f"creativecommons org licenses {short}"))
    for (element, name), version in product(_CC_ELEMENTS.items(), _CC_VERSIONS):
        short, label = element.replace("-", " "), f"cc-{element}-{version.replace(' ', '.')}"
        rules.append((label, "cc", 7, f"cc {short} {version}"))
        rules.append((label, "creative", 9, f"creative commons {name} {version}"))
        rules.append((label, "creativecommons", 9, f"creativecommons org licenses {short} {version}"))
    return rules


def _written() -> list[tuple[str, str, int, str]]:
    lines = (line.split(" | ") for line in _WRITTEN.strip().splitlines())
    return [(label, keywords, int(priority), pattern) for label, keywords, priority, pattern in lines]


def all_rules() -> list[Rule]:
    """Every rule, in the order that settles ties: written ones first, then the built families."""
    found = [*_written(), *_gnu(), *_creative_commons()]
    return [
        Rule(label, tuple(keywords.encode().split()), priority, re.compile(rf"(?:(?<= )|^)(?:{pattern})(?= |$)".encode()))
        for label, keywords, priority, pattern in found
    ]
