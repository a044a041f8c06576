"""Signatures of licence notices.

Texts are matched as lower-case words with one space between them, so
"Apache License, Version 2.0" reads "apache license version 2 0". Each line of a
table has a label, a keyword that every match contains, and a pattern. Earlier
tables have priority over later ones, and within a table earlier lines do.
"""

#: Sentences that grant or deny rights.
NOTICES = r"""
mit | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy
mit | the software is furnished | to whom the software is furnished to do so
isc | permission to use | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
hpnd | permission to use | permission to use copy modify and distribute this software and its documentation
bsd | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse or promote | neither the names? of .{1,80}? may be used to endorse or promote products
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software
apache-2.0 | apache | licensed under the apache license version 2 0
apache-2.0 | apache | you may not use this file except in compliance with the apache license
apache-1.1 | apache software foundation | this product includes software developed by the apache software foundation
gpl-3.0 | gnu general public | licensed under the gnu general public license version 3( 0)?
gpl-2.0 | gnu general public | licensed under the gnu general public license version 2( 0)?
gpl | free software you can redistribute | this program is free software you can redistribute it and or modify it
gpl-2.0-or-later | or at your option | either version 2 of the license or at your option any later version
gpl-3.0-or-later | or at your option | either version 3 of the license or at your option any later version
lgpl | free software you can redistribute | this library is free software you can redistribute it and or modify it
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v(ersion)? ?2 0
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
epl-1.0 | eclipse | made available under the terms of the eclipse public license v(ersion)? ?1 0
epl-2.0 | eclipse | made available under the terms of the eclipse public license v?(ersion )?2 0
cddl-1.0 | common development | subject to the terms of the common development and distribution license
unlicense | public domain | this is free and unencumbered software released into the public domain
cc0-1.0 | public domain | dedicated .{1,60}? to the public domain by waiving all of his or her rights
public-domain | public domain | (has been |is |are |was )?(released|placed|dedicated|put) (in|into|to) the public domain
public-domain | public domain | no copyright .{0,40}?public domain
wtfpl | what the | do what the .{1,8} you want to public license
zlib | as is | this software is provided as is without any express or implied warranty in no event
warranty-disclaimer | as is | the software is provided as is without warranty of any kind
warranty-disclaimer | without any warranty | distributed in the hope that it will be useful but without any warranty
boost-1.0 | boost | distributed under the boost software license version 1 0
ms-eula | license terms | these license terms are an agreement between
no-derivatives | derivative works | (no|not) .{0,20}?derivative works .{0,20}?permi(tted|ssion)
non-commercial | commercial | licen[cs]ed? for non commercial use only
non-commercial | commercial | (no|not for) commercial use without .{0,20}?(permission|licen[cs]e)
no-reproduction | reproduc | (may not|must not|cannot|no part .{1,40}? may) be reproduced .{1,60}?permission
no-redistribution | redistribut | (may not|must not|cannot) be .{0,40}?redistributed without .{0,30}?permission
used-with-permission | with permission | (used|reprinted|reproduced) with permission
"""

#: Names of licences, with the short names that tags use.
NAMES = r"""
apache-2.0 | apache | apache (software )?licen[cs]e (version |v)?2( 0)?
apache-1.1 | apache | apache (software )?licen[cs]e (version |v)?1 1
apache-1.0 | apache | apache (software )?licen[cs]e (version |v)?1 0
apache | apache | apache (software )?licen[cs]e
mit | mit | mit (x11 )?licen[cs]e
mit-0 | mit | mit no attribution licen[cs]e
x11 | x11 | x11 licen[cs]e
bsd-2-clause | bsd | (bsd 2 clause|2 clause bsd|simplified bsd|freebsd) licen[cs]e
bsd-3-clause | bsd | (bsd 3 clause|3 clause bsd|new bsd|revised bsd|modified bsd) licen[cs]e
bsd-4-clause | bsd | (bsd 4 clause|4 clause bsd|original bsd) licen[cs]e
0bsd | bsd | (zero clause bsd|bsd zero clause|0 clause bsd|0bsd) licen[cs]e
bsd | bsd | bsd (style )?licen[cs]e
isc | isc | isc licen[cs]e
agpl-3.0 | affero | (gnu )?affero general public licen[cs]e (version |v)?3( 0)?
agpl | affero | (gnu )?affero general public licen[cs]e
lgpl-3.0 | lesser | (gnu )?lesser general public licen[cs]e (version |v)?3( 0)?
lgpl-2.1 | lesser | (gnu )?lesser general public licen[cs]e (version |v)?2 1
lgpl-2.0 | library general | (gnu )?library general public licen[cs]e (version |v)?2( 0)?
lgpl | lesser | (gnu )?lesser general public licen[cs]e
gpl-3.0 | general public | (gnu )?general public licen[cs]e (version |v)?3( 0)?
gpl-2.0 | general public | (gnu )?general public licen[cs]e (version |v)?2( 0)?
gpl-1.0 | general public | (gnu )?general public licen[cs]e (version |v)?1( 0)?
gpl | general public | (gnu )?general public licen[cs]e
gfdl-1.3 | free documentation | (gnu )?free documentation licen[cs]e (version |v)?1 3
gfdl-1.2 | free documentation | (gnu )?free documentation licen[cs]e (version |v)?1 2
gfdl | free documentation | (gnu )?free documentation licen[cs]e
mpl-2.0 | mozilla | mozilla public licen[cs]e (version |v)?2( 0)?
mpl-1.1 | mozilla | mozilla public licen[cs]e (version |v)?1 1
mpl | mozilla | mozilla public licen[cs]e
epl-2.0 | eclipse | eclipse public licen[cs]e (version |v)?2( 0)?
epl-1.0 | eclipse | eclipse public licen[cs]e (version |v)?1( 0)?
epl | eclipse | eclipse public licen[cs]e
edl-1.0 | eclipse | eclipse distribution licen[cs]e
eupl-1.2 | european union | european union public licen[cs]e (version |v)?1 2
eupl-1.1 | european union | european union public licen[cs]e (version |v)?1 1
eupl | european union | european union public licen[cs]e
cddl-1.1 | common development | common development and distribution licen[cs]e (version |v)?1 1
cddl-1.0 | common development | common development and distribution licen[cs]e
cpl-1.0 | common public | common public licen[cs]e
cpal-1.0 | common public | common public attribution licen[cs]e
artistic-2.0 | artistic | artistic licen[cs]e (version |v)?2( 0)?
artistic-1.0 | artistic | artistic licen[cs]e
bsl-1.1 | business source | business source licen[cs]e
boost-1.0 | boost | boost software licen[cs]e
zlib | zlib | zlib (libpng )?licen[cs]e
libpng | libpng | libpng licen[cs]e
openssl | openssl | openssl licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
python-2.0 | python | python (software foundation )?licen[cs]e
php-3.01 | php | php licen[cs]e
ruby | ruby | ruby licen[cs]e
perl | perl | same terms as perl itself .{0,40}?licen[cs]e
unlicense | unlicen | the unlicen[cs]e
wtfpl | wtfpl | wtfpl licen[cs]e
vim | vim | vim licen[cs]e
ofl-1.1 | open font | (sil )?open font licen[cs]e
ubuntu-font-1.0 | ubuntu font | ubuntu font licen[cs]e
odbl-1.0 | open database | open database licen[cs]e
odc-by-1.0 | open data commons | open data commons attribution licen[cs]e
pddl-1.0 | open data commons | open data commons public domain dedication( and licen[cs]e)?
ogl-uk-3.0 | open government | open government licen[cs]e (version |v)?3( 0)?
ogl-uk | open government | open government licen[cs]e
etalab-2.0 | etalab | etalab .{0,20}?licen[cs]e
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
apsl-2.0 | apple | apple public source licen[cs]e
ibm-pl-1.0 | ibm | ibm public licen[cs]e
osl-3.0 | open software | open software licen[cs]e
afl-3.0 | academic free | academic free licen[cs]e
ecl-2.0 | educational community | educational community licen[cs]e
ncsa | illinois | (university of )?illinois .{0,10}?(ncsa )?open source licen[cs]e
upl-1.0 | universal permissive | universal permissive licen[cs]e
mulan-psl-2.0 | mulan | mulan (permissive|psl) (software )?licen[cs]e
cecill-2.1 | cecill | cecill (free software )?licen[cs]e
sspl-1.0 | server side public | server side public licen[cs]e
elastic-2.0 | elastic | elastic licen[cs]e( (version |v)?2( 0)?)?
polyform-nc-1.0 | polyform | polyform noncommercial licen[cs]e
openrail | openrail | openrail( m)? licen[cs]e
rail | responsible ai | responsible ai licen[cs]e
llama | llama | llama [23]?( [0-9])? ?community licen[cs]e
free-art-1.3 | free art | free art licen[cs]e
against-drm | against drm | against drm licen[cs]e
cc0-1.0 | cc0 | cc0( (version |v)?1( 0)?)?( universal)?
cc0-1.0 | creative commons | creative commons (zero|cc0)( (version |v)?1( 0)?)?
cc-by-nc-nd | cc by nc nd | cc by nc nd( [1-4] [05])?
cc-by-nc-sa | cc by nc sa | cc by nc sa( [1-4] [05])?
cc-by-nc | cc by nc | cc by nc( [1-4] [05])?
cc-by-nd | cc by nd | cc by nd( [1-4] [05])?
cc-by-sa | cc by sa | cc by sa( [1-4] [05])?
cc-by | cc by | cc by( [1-4] [05])?
cc-by-nc-nd | creative commons | creative commons attribution non ?commercial no deriv(ative)?s( works)?( [1-4] [05])?
cc-by-nc-sa | creative commons | creative commons attribution non ?commercial share ?alike( [1-4] [05])?
cc-by-nc | creative commons | creative commons attribution non ?commercial( [1-4] [05])?
cc-by-nd | creative commons | creative commons attribution no deriv(ative)?s( works)?( [1-4] [05])?
cc-by-sa | creative commons | creative commons attribution share ?alike( [1-4] [05])?
cc-by | creative commons | creative commons attribution( [1-4] [05])?
cc | creative commons | creative commons( licen[cs]e)?
"""

#: Words about rights that name no licence.
HINTS = r"""
reserved | all rights reserved | all rights reserved
reserved | rights reserved | (some|no|certain) rights reserved
reserved | derechos reservados | (todos los )?derechos reservados
reserved | droits r | tous droits réservés
reserved | rechte vorbehalten | alle rechte vorbehalten
copyright | copyright | copyright (c )?((19|20)[0-9]{2})( (19|20)[0-9]{2})*( by)?
copyright | copyright | copyright (holders?|owners?|notice|law|protected)
copyright | copyright | (c )?copyright
proprietary | proprietary | proprietary (and confidential|licen[cs]e|software)
commercial | commercial | commercial licen[cs]e
trial | trial | (trial|evaluation) licen[cs]e
open-source | open source | open source licen[cs]e
free-software | free software | free software licen[cs]e
copyleft | copyleft | copyleft
royalty-free | royalty free | royalty free( licen[cs]e)?
public-domain | public domain | public domain
dual-licensed | dual licen | dual licen[cs]ed( under)?
sublicense | sublicen | sublicen[cs](e|ed|ing|able)
licensed | licen | (re)?licen[cs]ed (under|by|to|from|for)
licensed | licen | (released|distributed|published|available|provided) under .{0,40}?licen[cs]e
licensed | licen | licen[cs]e (agreement|terms|conditions|key|fee|notice)
licensed | licen | under (the |a |an )?.{0,20}?licen[cs]e
"""

#: Phrases that every text is searched for, whatever else covers them.
PHRASES = r"""
cc-by | cc by | cc by
gpl | general public license | general public license
reserved | all rights reserved | all rights reserved
"""

#: Every match of any pattern lies in a text with one of these.
GATE = ("licen", "copyright", "reserv", "public domain", "cc by", "cc0", "creative commons", "permission", "warranty",
        "copyleft", "proprietary", "redistribut", "royalty free", "apache software", "to whom the software", "vorbehalten",
        "droits r", "open data commons", "advertising materials", "endorse or promote",
        "derivative works")


def parse(table: str) -> list[tuple[str, str, str]]:
    return [tuple(part.strip() for part in line.split("|", 2)) for line in table.strip().splitlines()]


def tags() -> list[tuple[str, str, str]]:
    """For every named licence, the machine-readable line that declares it."""
    return [(label, "license identifier", f"spdx license identifier {label.replace('-', ' ').replace('.', ' ')}( only| or later)?")
            for label in sorted({label for label, _, _ in parse(NAMES)}, key=lambda x: (-len(x), x))]


def ordered() -> list[dict]:
    """All signatures by priority: 1 to 4 from notices and tags to hints; 0 marks the phrases."""
    tables = [(0, parse(PHRASES)), (1, parse(NOTICES)), (2, tags()), (3, parse(NAMES)), (4, parse(HINTS))]
    found = [(priority, *rule) for priority, rules in tables for rule in rules]
    return [{"rule": k, "priority": p, "label": label, "keyword": word, "pattern": f"(?<= )(?:{pattern})(?= )"}
            for k, (p, label, word, pattern) in enumerate(found)]
