"""License detection signatures, grouped into tiers from most to least specific.

Each entry is a (label, keywords, pattern) tuple. Labels use SPDX identifiers where available.
Patterns run against lowercased words joined by single spaces, so "Apache-2.0" becomes "apache 2 0".
Every match must contain one of the keywords as a whole word. Uppercase tokens in a pattern are
macros expanded from ``_PATTERN_MACROS``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple


class Signature(NamedTuple):
    # If None, a match reports no license and only suppresses overlapping matches.
    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


_PATTERN_MACROS = {
    "LIC": "licen[cs]e",
    "V": "(version |ver |v |v)?",
    "PL": "public licen[cs]e",
    "GPL": "general public licen[cs]e",
    "FSF": "(as published by the free software foundation )?(either )?",
    "LATER": "(of the licen[cs]e )?or (at your option )?(any )?later( version)?",
    "UNDER": "(licen[cs]ed|released|distributed|published) under (the terms of )?(the |an? )?",
    "BY": "creative commons attribution",
    "NC": "non ?commercial",
    "SA": "share ?alike",
    "ND": "no ?deriv(s|atives|ative works)",
    "CC": "creativecommons org",
    "OSI": "opensource org licenses?",
    "GNU": "gnu org licenses (old licenses )?",
    "YEAR": "(19|20)[0-9]{2}",
    "SOME": "([^ ]+ ){0,8}?",
}

# False positives: phrases that mention a license without granting it, or resemble a license name.
_NEGATION_PATTERNS = (
    (None, "gpl lgpl agpl", "(not|never|no longer) UNDER(gnu )?[al]?gpl"),
    (None, "general", "(not|never|no longer) UNDER(gnu )?(lesser |affero )?GPL"),
    (
        None,
        "mit bsd apache mozilla",
        "(not|never|no longer) UNDER(mit|bsd|apache|mozilla)",
    ),
    (None, "cc commons", "(not|never|no longer) UNDER(cc by|creative commons)"),
    (None, "domain", "(not|never|no longer) (yet )?(in|part of) the public domain"),
    (None, "compatible incompatible", "(in)?compatible with the (gnu )?([al]?gpl|GPL)"),
    (None, "compatible incompatible", "[al]?gpl (in)?compatible"),
    (None, "cc", "cc by (e ?mail|mail|fax|post|mistake|default)"),
)

_URL_PATTERNS = (
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("apache-2.0", "opensource", "OSI apache ?2 0"),
    ("mit", "opensource", "OSI mit( license)?"),
    ("mit-0", "opensource", "OSI mit 0"),
    ("isc", "opensource", "OSI isc"),
    ("bsd-2-clause", "opensource", "OSI bsd 2 clause"),
    ("bsd-3-clause", "opensource", "OSI bsd 3 clause"),
    ("mit", "mit", "mit license org"),
    ("gpl-3.0", "gnu", "GNUgpl 3 0"),
    ("gpl-2.0", "gnu", "GNUgpl 2 0"),
    ("lgpl-3.0", "gnu", "GNUlgpl 3 0"),
    ("lgpl-2.1", "gnu", "GNUlgpl 2 1"),
    ("agpl-3.0", "gnu", "GNUagpl( 3 0)?"),
    ("gfdl-1.3", "gnu", "GNUfdl 1 3"),
    ("mpl-2.0", "mozilla", "mozilla org (en us )?mpl 2 0"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (2 0|v20)"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("ofl", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("lppl", "lppl", "latex project org lppl"),
    ("cc-by", "creativecommons", "CC licenses by"),
    ("cc-by-sa", "creativecommons", "CC licenses by sa"),
    ("cc-by-nd", "creativecommons", "CC licenses by nd"),
    ("cc-by-nc", "creativecommons", "CC licenses by nc"),
    ("cc-by-nc-sa", "creativecommons", "CC licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons", "CC licenses by nc nd"),
    ("cc0-1.0", "creativecommons", "CC publicdomain zero"),
    (
        "public-domain",
        "creativecommons",
        "CC (publicdomain mark|licenses publicdomain)",
    ),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
)

# Distinctive phrases from a license's text that identify it even when it is not named.
_LICENSE_TEXT_PATTERNS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "bsl-1.0",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "ofl",
        "font",
        "permission is hereby granted free of charge SOMEcopy of the font software",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "x11",
        "advertising",
        "shall not be used in advertising or otherwise to promote the sale",
    ),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee SOMEprovided",
    ),
    (
        "0bsd",
        "fee",
        "purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "hpnd",
        "fee",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse",
        "to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("beerware", "beer", "this stuff is worth it you can buy (me|us) a beer"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "fsfap",
        "royalty",
        "without modification are permitted in any medium without royalty",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (and or )?distribute"),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("gpl-3.0", "copyleft", "gnu GPL is a free copyleft license for software"),
    ("gfdl", "invariant", "with no invariant sections (with )?no front cover texts"),
    (
        "perl",
        "perl",
        "under the same terms as (the )?perl( 5)?( programming language)? itself",
    ),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("cc0-1.0", "waived", "waived all copyright and related or neighbou?ring rights"),
    (
        "public-domain",
        "dedicated",
        "any copyright SOMEis dedicated to the public domain",
    ),
)

_VERSION_PATTERNS = (
    ("agpl-3.0-or-later", "affero", "(gnu )?affero GPL FSFV3( 0)? LATER"),
    ("agpl-3.0-or-later", "agpl agplv3 agpl3", "agpl( V|v)?3( 0)? LATER"),
    ("agpl-3.0", "affero", "(gnu )?affero (GPL|gpl) (agpl )?FSFV3( 0)?"),
    ("agpl-3.0", "agpl agplv3 agpl3", "agpl( V|v)?3( 0)?"),
    ("agpl-1.0", "affero agpl", "(affero GPL|agpl) V1( 0)?"),
    ("lgpl-3.0-or-later", "lesser", "(gnu )?lesser GPL FSFV3( 0)? LATER"),
    ("lgpl-3.0-or-later", "lgpl lgplv3 lgpl3", "lgpl( V|v)?3( 0)? LATER"),
    ("lgpl-3.0", "lesser", "(gnu )?lesser (GPL|gpl) (lgpl )?FSFV3( 0)?"),
    ("lgpl-3.0", "lgpl lgplv3 lgpl3", "lgpl( V|v)?3( 0)?"),
    ("lgpl-2.1-or-later", "lesser", "(gnu )?lesser GPL FSFV2 1 LATER"),
    ("lgpl-2.1-or-later", "lgpl lgplv2 lgpl2", "lgpl( V|v)?2 1 LATER"),
    ("lgpl-2.1", "lesser", "(gnu )?lesser (GPL|gpl) (lgpl )?FSFV2 1"),
    ("lgpl-2.1", "lgpl lgplv2 lgpl2", "lgpl( V|v)?2 1"),
    ("lgpl-2.0-or-later", "general", "(gnu )?(library|lesser) GPL FSFV2( 0)? LATER"),
    ("lgpl-2.0", "general", "(gnu )?(library|lesser) GPL FSFV2( 0)?"),
    ("lgpl-2.0", "lgpl lgplv2 lgpl2", "lgpl( V|v)?2( 0)?"),
    ("gpl-3.0-or-later", "general", "(gnu )?GPL FSFV3( 0)? LATER"),
    ("gpl-3.0-or-later", "gpl gplv3 gpl3", "gpl( V|v)?3( 0)? LATER"),
    ("gpl-3.0", "general", "(gnu )?GPL (gpl )?FSFV3( 0)?|version 3 of the gnu GPL"),
    ("gpl-3.0", "gpl gplv3 gpl3", "gpl( V|v)?3( 0)?"),
    ("gpl-2.0-or-later", "general", "(gnu )?GPL FSFV2( 0)? LATER"),
    ("gpl-2.0-or-later", "gpl gplv2 gpl2", "gpl( V|v)?2( 0)? LATER"),
    ("gpl-2.0", "general", "(gnu )?GPL (gpl )?FSFV2( 0)?|version 2 of the gnu GPL"),
    ("gpl-2.0", "gpl gplv2 gpl2", "gpl( V|v)?2( 0)?"),
    ("gpl-1.0", "general gpl gplv1", "(gnu )?GPL FSFversion 1( 0)?|gpl V1 0|gplv1"),
    ("gfdl-1.3", "documentation gfdl", "((gnu )?free documentation LIC|gfdl) V1 3"),
    ("gfdl-1.2", "documentation gfdl", "((gnu )?free documentation LIC|gfdl) V1 2"),
    ("gfdl-1.1", "documentation gfdl", "((gnu )?free documentation LIC|gfdl) V1 1"),
    ("apache-2.0", "apache", "apache (software )?LIC V2( 0)?"),
    ("apache-2.0", "apache asl", "(apache|asl) V2 (0( LIC)?|LIC)"),
    ("apache-1.1", "apache", "apache ((software )?LIC )?V1 1"),
    ("apache-1.0", "apache", "apache (software )?LIC V1 0"),
    ("mpl-2.0", "mozilla mpl mplv2", "(mozilla PL|mpl) V2( 0)?|mplv2"),
    ("mpl-1.1", "mozilla mpl", "(mozilla PL|mpl) V1 1"),
    ("mpl-1.0", "mozilla mpl", "(mozilla PL|mpl) V1 0"),
    ("epl-2.0", "eclipse epl", "(eclipse PL|epl) V2 0"),
    ("epl-1.0", "eclipse epl", "(eclipse PL|epl) V1 0"),
    (
        "cddl-1.1",
        "distribution cddl",
        "(common development and distribution LIC|cddl) V1 1",
    ),
    (
        "cddl-1.0",
        "distribution cddl",
        "(common development and distribution LIC|cddl) V1 0",
    ),
    ("cpl-1.0", "common cpl", "(common PL|cpl) V1 0"),
    ("eupl-1.2", "european eupl", "(european union PL|eupl) V1 2"),
    ("eupl-1.1", "european eupl", "(european union PL|eupl) V1 1"),
    ("artistic-2.0", "artistic", "artistic (LIC )?V2 0"),
    ("artistic-1.0", "artistic", "artistic (LIC )?V1 0"),
    ("afl-3.0", "academic afl", "(academic free LIC|afl) V3 0"),
    ("afl-2.1", "academic afl", "(academic free LIC|afl) V2 1"),
    ("osl-3.0", "software osl", "(open software LIC|osl) V3 0"),
    ("ecl-2.0", "educational ecl", "(educational community LIC|ecl) V2 0"),
    ("lppl-1.3", "latex lppl", "(latex project PL|lppl) (either )?V1 3[abc]?"),
    ("ofl-1.1", "font ofl", "((sil )?open font LIC|ofl) V1 1"),
    ("cecill-2.1", "cecill", "cecill (LIC )?V2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("php-3.01", "php", "php (LIC )?V3 01|version 3 01 of the php LIC"),
    ("zpl-2.1", "zope zpl", "(zope PL|zpl) V2 1"),
    ("bsl-1.0", "boost bsl", "boost software LIC( V1 0)?|bsl 1 0"),
    ("busl-1.1", "business busl", "business source LIC( V1 1)?|busl 1 1"),
    ("sspl-1.0", "server sspl", "server side PL( V1( 0)?)?|sspl V1( 0)?"),
    ("elastic-2.0", "elastic elv2", "elastic LIC V2( 0)?|elv2"),
    ("upl-1.0", "permissive upl", "universal permissive LIC|upl V1 0"),
    ("mulanpsl-2.0", "mulan mulanpsl", "mulan( ?psl| permissive software LIC) V2( 0)?"),
    ("blueoak-1.0.0", "oak blueoak", "blue oak model LIC|blueoak 1 0 0"),
    ("mit-0", "mit", "mit (no attribution|0 LIC)|LIC (identifier )?mit 0"),
    ("0bsd", "0bsd bsd", "0bsd|(zero|0) clause bsd|bsd zero clause"),
    ("bsd-1-clause", "bsd", "bsd (1|one) clause|(1|one) clause bsd"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (plus )?patent"),
    ("bsd-2-clause", "bsd", "bsd (2|two) clause|(2|two) clause bsd"),
    ("bsd-2-clause", "bsd freebsd", "(simplified bsd|freebsd) LIC"),
    ("bsd-3-clause-clear", "bsd", "bsd 3 clause clear|clear bsd LIC"),
    ("bsd-3-clause", "bsd", "bsd (3|three) clause|(3|three) clause bsd"),
    ("bsd-3-clause", "bsd", "(new|modified|revised) bsd LIC"),
    (
        "bsd-4-clause",
        "bsd",
        "bsd (4|four) clause|(4|four) clause bsd|(original|old) bsd LIC",
    ),
    ("cc-by-4.0", "cc commons", "(cc by|BY) (LIC )?V4 0"),
    ("cc-by-3.0", "cc commons", "(cc by|BY) (LIC )?V3 0"),
    ("cc-by-2.5", "cc commons", "(cc by|BY) (LIC )?V2 5"),
    ("cc-by-2.0", "cc commons", "(cc by|BY) (LIC )?V2 0"),
    ("cc-by-sa-4.0", "cc commons", "(cc by sa|BY SA) (LIC )?V4 0"),
    ("cc-by-sa-3.0", "cc commons", "(cc by sa|BY SA) (LIC )?V3 0"),
    ("cc-by-sa-2.5", "cc commons", "(cc by sa|BY SA) (LIC )?V2 5"),
    ("cc-by-sa-2.0", "cc commons", "(cc by sa|BY SA) (LIC )?V2 0"),
    ("cc-by-nd-4.0", "cc commons", "(cc by nd|BY ND) (LIC )?V4 0"),
    ("cc-by-nd-3.0", "cc commons", "(cc by nd|BY ND) (LIC )?V3 0"),
    ("cc-by-nc-4.0", "cc commons", "(cc by nc|BY NC) (LIC )?V4 0"),
    ("cc-by-nc-3.0", "cc commons", "(cc by nc|BY NC) (LIC )?V3 0"),
    ("cc-by-nc-2.0", "cc commons", "(cc by nc|BY NC) (LIC )?V2 0"),
    ("cc-by-nc-sa-4.0", "cc commons", "(cc by nc sa|BY NC SA) (LIC )?V4 0"),
    ("cc-by-nc-sa-3.0", "cc commons", "(cc by nc sa|BY NC SA) (LIC )?V3 0"),
    ("cc-by-nc-nd-4.0", "cc commons", "(cc by nc nd|BY NC ND) (LIC )?V4 0"),
    ("cc-by-nc-nd-3.0", "cc commons", "(cc by nc nd|BY NC ND) (LIC )?V3 0"),
    (
        "cc0-1.0",
        "cc0 zero",
        "((creative commons )?cc0|(creative commons|cc) zero)( V1 0)?",
    ),
    ("odbl-1.0", "database odbl", "open database LIC|odbl"),
    ("odc-by-1.0", "commons odc", "open data commons attribution|odc by"),
    ("pddl-1.0", "dedication pddl", "public domain dedication (and )?LIC|pddl V1 0"),
    ("cdla-permissive", "permissive", "(community data LIC agreement|cdla) permissive"),
    ("cdla-sharing", "sharing", "(community data LIC agreement|cdla) sharing"),
    ("ogl-uk-3.0", "government ogl", "open government LIC V3( 0)?|ogl uk 3 0"),
    ("ogl-canada-2.0", "canada", "(open government LIC|ogl) canada"),
    ("etalab-2.0", "ouverte etalab", "(licence ouverte( open licence)?|etalab) V2 0"),
    (
        "dl-de-by-2.0",
        "datenlizenz dl",
        "datenlizenz deutschland namensnennung|dl de by 2 0",
    ),
    ("dl-de-zero-2.0", "datenlizenz dl", "datenlizenz deutschland zero|dl de zero 2 0"),
)

_NAME_PATTERNS = (
    ("cc-by", "cc", "cc by"),
    ("gpl", "general", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
    ("cc-by", "commons", "BY"),
    (
        "cc-by",
        "commons",
        "creative commons (namensnennung|paternité|reconocimiento|atribución)",
    ),
    ("cc-by-sa", "cc commons", "cc by sa|BY SA"),
    (
        "cc-by-sa",
        "weitergabe",
        "(creative commons )?namensnennung weitergabe unter gleichen",
    ),
    (
        "cc-by-sa",
        "partage",
        "(creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-sa",
        "commons",
        "creative commons (reconocimiento|atribución) compartir ?igual",
    ),
    ("cc-by-nd", "cc commons", "cc by nd|BY ND"),
    ("cc-by-nc", "cc commons", "cc by nc|BY NC"),
    (
        "cc-by-nc",
        "namensnennung",
        "(creative commons )?namensnennung nicht ?kommerziell",
    ),
    ("cc-by-nc", "commerciale", "(BY |attribution )pas d( |’)utilisation commerciale"),
    (
        "cc-by-nc",
        "nocomercial",
        "(creative commons )?(reconocimiento|atribución) nocomercial",
    ),
    ("cc-by-nc-sa", "cc commons", "cc by nc sa|BY NC SA"),
    ("cc-by-nc-nd", "cc commons", "cc by nc nd|BY NC ND"),
    ("agpl", "affero agpl", "(gnu )?(affero (GPL|gpl)|agpl)"),
    ("lgpl", "general lgpl", "(gnu )?((lesser|library) GPL|lgpl)"),
    ("gpl", "gnu", "gnu (GPL|PL|gpl)"),
    ("gpl", "gpl", "UNDERgpl|gpl LICd?|LIC gpl"),
    ("gpl", "gnu", "licence publique générale gnu|licencia pública general (de )?gnu"),
    ("gfdl", "documentation gfdl fdl", "gnu free documentation LIC|gfdl|gnu fdl"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc (runtime library )?exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("mit", "mit", "mit (style |x11 |expat )?LICd?"),
    ("mit", "mit", "UNDERmit|LIC (identifier )?mit"),
    ("mit", "expat", "expat LIC"),
    ("mit", "lizenz licencia", "(der|die) mit lizenz|licencia mit"),
    ("x11", "x11", "x11 LIC"),
    ("isc", "isc", "isc LIC|LIC (identifier )?isc"),
    ("bsd", "bsd", "bsd (style |like )?LICd?|UNDERbsd|LIC bsd"),
    ("apache", "apache", "apache (software )?(LIC|lizenz)|(licence|licencia) apache"),
    ("mpl", "mozilla", "mozilla PL"),
    ("npl", "netscape", "netscape PL"),
    ("epl", "eclipse", "eclipse PL"),
    ("edl", "eclipse", "eclipse distribution LIC"),
    ("cddl", "distribution cddl", "common development and distribution LIC|cddl"),
    ("cpl", "common", "common PL"),
    ("cpal", "attribution", "common public attribution LIC"),
    ("ipl", "ibm", "ibm PL"),
    ("eupl", "european eupl", "european union PL|eupl"),
    ("cecill", "cecill", "cecill"),
    ("artistic", "artistic", "(perl|clarified) artistic LIC|UNDERartistic LIC"),
    ("afl", "academic", "academic free LIC"),
    ("osl", "software", "open software LIC"),
    ("lppl", "latex", "latex project PL"),
    ("ofl", "font ofl", "open font LIC|sil ofl"),
    ("ms-pl", "microsoft pl", "microsoft PL|ms pl"),
    ("ms-rl", "microsoft rl", "microsoft reciprocal LIC|ms rl"),
    ("apsl", "apple apsl", "apple public source LIC|apsl"),
    ("qpl", "q qpl", "q PL|qpl V1 0"),
    ("rpl", "reciprocal", "reciprocal PL"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa", "ncsa (open source )?LIC"),
    ("psf", "python psf", "(python software foundation|psf) LIC"),
    ("php", "php", "php LIC"),
    ("ruby", "ruby", "ruby (s )?LIC"),
    ("vim", "vim", "vim LIC"),
    ("postgresql", "postgresql", "postgresql LIC"),
    ("openssl", "openssl ssleay", "(openssl|ssleay) LIC"),
    ("oldap", "openldap", "openldap PL"),
    ("sleepycat", "sleepycat", "sleepycat (public )?LIC"),
    ("zlib", "zlib", "zlib (libpng )?LIC|LIC (identifier )?zlib"),
    ("w3c", "w3c", "w3c (software |document )(notice and |and document )?LIC"),
    ("unicode", "unicode", "unicode (inc )?LIC"),
    ("unlicense", "unlicense", "(the|LIC( identifier)?) unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware ware", "beerware|beer ware LIC"),
    (
        "polyform",
        "polyform",
        "polyform (NC|shield|strict|perimeter|small business|free trial)",
    ),
    ("commons-clause", "clause", "commons clause"),
    ("hippocratic", "hippocratic", "hippocratic LIC"),
    (
        "openrail",
        "openrail rail responsible",
        "openrail|open rail m|responsible ai LIC",
    ),
    ("lal", "art", "free art LIC|licence art libre"),
    ("opl", "publication", "open publication LIC"),
    ("ogl", "government", "open government LIC"),
    ("crown-copyright", "crown", "crown copyright"),
    (
        "public-domain",
        "domain",
        "(released|placed|dedicated|is) (in|into|to) the public domain",
    ),
    ("public-domain", "domain", "public domain (mark|dedication)"),
    ("public-domain", "gemeinfrei", "(ist|sind) gemeinfrei"),
    (
        "public-domain",
        "domaine dominio",
        "dans le domaine public|(de|en el) dominio público",
    ),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "droits", "tous droits r(é|e)serv(é|e)s"),
    (
        "reserved",
        "reservados",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("reserved", "reservados", "todos os direitos reservados"),
    ("reserved", "riservati", "tutti i diritti (sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement eula", "end user LIC agreement|eula"),
    ("no-copying", "reproduced", "no part of this SOMEmay be reproduced"),
    (
        "no-copying",
        "permission",
        "may not be (copied|reproduced) SOMEwithout SOMEpermission",
    ),
    (
        "no-copying",
        "prohibited",
        "unauthori[sz]ed (copying|reproduction) SOMEprohibited",
    ),
    ("no-copying", "nachdruck", "nachdruck SOME(verboten|nur mit SOMEgenehmigung)"),
    ("no-copying", "interdite", "reproduction SOMEinterdite"),
    ("no-copying", "prohibida", "prohibida (la|su) reproducción"),
    ("non-commercial", "only", "for (personal (and )?)?NC (use|purposes) only"),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is prohibited",
    ),
    (
        "research-only",
        "only",
        "for (academic |research |educational )(use|purposes) only",
    ),
    (
        "no-training",
        "train training",
        "not be used (to train|for training) SOME(ai|models?)",
    ),
    ("no-training", "mining", "text and data mining SOME(reserved|prohibited)"),
    ("no-training", "noai noimageai", "no(image)?ai"),
)

# Phrases indicating that license terms apply, without identifying a specific license.
_HINT_PATTERNS = (
    ("creative-commons", "commons", "creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("copyleft", "copyleft", "copyleft"),
    ("copyright", "copyright", "copyright (c |© )?YEAR"),
    ("copyright", "©", "© YEAR"),
    ("copyright", "copyright", "protected by copyright"),
    ("copyright", "urheberrechtlich", "urheberrechtlich geschützt"),
    ("unknown", "spdx", "spdx license identifier [^ ]+"),
    (
        "unknown",
        "licensed licenced",
        "licen[cs]ed under (the terms of )?(the |an? )?(gnu )?[^ ]+",
    ),
    ("unknown", "see", "see the (file (LIC|copying)|(LIC|copying) file)"),
    ("unknown", "redistribute", "is free software you can redistribute it"),
    (
        "by-permission",
        "permission",
        "(reprinted|reproduced|used) (with|by) (kind )?permission",
    ),
)

# (entries, priority, confidence) for each tier.
_TIERS = (
    (_NEGATION_PATTERNS, 5, 0.0),
    (_URL_PATTERNS, 4, 0.95),
    (_LICENSE_TEXT_PATTERNS, 3, 0.95),
    (_VERSION_PATTERNS, 3, 0.9),
    (_NAME_PATTERNS, 2, 0.7),
    (_HINT_PATTERNS, 1, 0.3),
)


def _signatures() -> Iterator[Signature]:
    macro_regex = re.compile("|".join(sorted(_PATTERN_MACROS, key=len, reverse=True)))
    for entries, priority, confidence in _TIERS:
        for label, keywords, pattern in entries:
            expanded = macro_regex.sub(lambda match: _PATTERN_MACROS[match[0]], pattern)
            yield Signature(
                label, tuple(keywords.split()), expanded, priority, confidence
            )


SIGNATURES = tuple(_signatures())
