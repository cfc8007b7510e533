"""Regex rules for detecting licenses and reserved-rights notices.

Patterns match whole words in normalized text: A-Z is lowercased, and each run of ASCII punctuation and
whitespace is collapsed to a single space, so "GPL-2.0+" becomes "gpl 2 0".
Each line holds a label and a pattern. Rules in a section share a priority, and ties go to the earlier rule.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A detection rule. `priority` (1 to 100) is also the percent confidence that a match is labeled correctly."""

    label: str
    priority: int
    pattern: str


def _parse_rules(priority: int, rules_text: str) -> tuple[LicenseRule, ...]:
    entries = (line.split(maxsplit=1) for line in rules_text.strip().splitlines())
    return tuple(LicenseRule(label, priority, pattern) for label, pattern in entries)


_DECLARATION_RULES = _parse_rules(
    100,
    r"""
    0bsd             spdx license identifier 0bsd
    agpl-3.0         spdx license identifier agpl 3 0(?: only| or later)?
    apache-1.1       spdx license identifier apache 1 1
    apache-2.0       spdx license identifier apache 2 0
    artistic-2.0     spdx license identifier artistic 2 0
    bsd-2-clause     spdx license identifier bsd 2 clause
    bsd-3-clause     spdx license identifier bsd 3 clause
    bsd-4-clause     spdx license identifier bsd 4 clause
    bsl-1.0          spdx license identifier bsl 1 0
    busl-1.1         spdx license identifier busl 1 1
    cc0              spdx license identifier cc0 1 0
    cddl             spdx license identifier cddl 1 [01]
    epl-1.0          spdx license identifier epl 1 0
    epl-2.0          spdx license identifier epl 2 0
    eupl             spdx license identifier eupl 1 [012]
    gfdl             spdx license identifier gfdl 1 [123]
    gpl-2.0          spdx license identifier gpl 2 0(?: only| or later)?
    gpl-3.0          spdx license identifier gpl 3 0(?: only| or later)?
    isc              spdx license identifier isc
    lgpl-2.1         spdx license identifier lgpl 2 1(?: only| or later)?
    lgpl-3.0         spdx license identifier lgpl 3 0(?: only| or later)?
    mit-0            spdx license identifier mit 0
    mit              spdx license identifier mit
    mpl-2.0          spdx license identifier mpl 2 0
    ofl              spdx license identifier ofl 1 [01]
    unlicense        spdx license identifier unlicense
    zlib             spdx license identifier zlib
    """,
)

_URL_RULES = _parse_rules(
    95,
    r"""
    agpl-3.0         gnu org licenses agpl(?: 3 0)?
    apache-2.0       apache org licenses license 2 0
    bsd-2-clause     opensource org licenses? bsd 2 clause
    bsd-3-clause     opensource org licenses? bsd 3 clause
    bsl-1.0          boost org license 1 0 txt
    cc-by-nc-nd      creativecommons org licenses by nc nd
    cc-by-nc-sa      creativecommons org licenses by nc sa
    cc-by-nc         creativecommons org licenses by nc
    cc-by-nd         creativecommons org licenses by nd
    cc-by-sa         creativecommons org licenses by sa
    cc-by            creativecommons org licenses by
    cc0              creativecommons org publicdomain zero
    public-domain    creativecommons org publicdomain mark
    epl-1.0          eclipse org legal epl v10
    epl-2.0          eclipse org legal epl (?:2 0|v20)
    gfdl             gnu org (?:licenses|copyleft) fdl
    gpl-2.0          gnu org licenses (?:old licenses )?gpl 2 0
    gpl-3.0          gnu org licenses gpl 3 0
    isc              opensource org licenses? isc
    lgpl-2.1         gnu org licenses (?:old licenses )?lgpl 2 1
    lgpl-3.0         gnu org licenses lgpl 3 0
    mit              opensource org licenses? mit
    mpl-2.0          mozilla org mpl 2 0
    odbl             opendatacommons org licenses odbl
    odc-by           opendatacommons org licenses by
    ofl              scripts sil org ofl
    ogl              nationalarchives gov uk doc open government licence
    pddl             opendatacommons org licenses pddl
    unlicense        unlicense org
    wtfpl            wtfpl net
    """,
)

_LICENSE_TEXT_RULES = _parse_rules(
    90,
    r"""
    mit              permission is hereby granted free of charge to any person obtaining a copy
    mit              the above copyright notice and this permission notice shall be included in all copies
    isc              and or distribute this software for any purpose with or without fee is hereby granted provided
    0bsd             for any purpose with or without fee is hereby granted the software is provided as is
    bsd-4-clause     all advertising materials mentioning features or use of this software must display
    bsd-3-clause     neither the name of(?: \S+){1,12} may be used to endorse or promote products derived
    bsd              redistribution and use in source and binary forms with or without modification are permitted
    apache-2.0       licensed to the apache software foundation(?: asf)? under one or more contributor
    apache-2.0       each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free
    mpl-2.0          this source code form is subject to the terms of the mozilla public license v 2 0
    mpl-1.1          the contents of this file are subject to the mozilla public license version 1 1
    zlib             the origin of this software must not be misrepresented
    bsl-1.0          permission is hereby granted free of charge to any person or organization obtaining a copy
    unlicense        this is free and unencumbered software released into the public domain
    wtfpl            do what the \S+ you want to public license
    beerware         you can buy me a beer in return
    json             the software shall be used for good not evil
    postgresql       for any purpose without fee and without a written agreement is hereby granted
    openssl          this product includes software developed by the openssl project
    php              this product includes php software freely available from
    artistic         under the same terms as perl itself
    ofl              this font software is licensed under the sil open font license
    gfdl             with no invariant sections no front cover texts and no back cover texts
    cc0              has waived all copyright and related or neighbou?ring rights
    ogl              contains public sector information licensed under the open government licence
    fsf-permissive   with or without modification are permitted in any medium without royalty
    commons-clause   does not grant to you the right to sell the software
    reserved         no part of this (?:book|publication|work|document|site) may be (?:reproduced|copied)
    reserved         may not be published broadcast rewritten or redistributed
    proprietary      unauthori[sz]ed copying of this file via any medium is strictly prohibited
    """,
)

_EXACT_NAME_RULES = _parse_rules(
    80,
    r"""
    agpl-3.0         affero general public licen[cs]e(?: as published by(?: \S+){4,5})? (?:version |v ?)?3(?: 0)?
    lgpl-2.0         library general public licen[cs]e(?: as published by(?: \S+){4,5})? (?:version |v ?)?2(?: 0)?
    lgpl-2.1         lesser general public licen[cs]e(?: as published by(?: \S+){4,5})? (?:version |v ?)?2 1
    lgpl-3.0         lesser general public licen[cs]e(?: as published by(?: \S+){4,5})? (?:version |v ?)?3(?: 0)?
    gpl-1.0          general public licen[cs]e(?: as published by(?: \S+){4,5})? (?:version |v ?)?1(?: 0)?
    gpl-2.0          general public licen[cs]e(?: as published by(?: \S+){4,5})? (?:version |v ?)?2(?: 0)?
    gpl-3.0          general public licen[cs]e(?: as published by(?: \S+){4,5})? (?:version |v ?)?3(?: 0)?
    agpl-3.0         agpl ?(?:v ?|version )?3(?: 0)?
    lgpl-2.1         lgpl ?(?:v ?|version )?2 1
    lgpl-3.0         lgpl ?(?:v ?|version )?3(?: 0)?
    gpl-2.0          gpl ?(?:v ?|version )?2(?: 0)?
    gpl-3.0          gpl ?(?:v ?|version )?3(?: 0)?
    apache-1.1       apache (?:software )?licen[cs]e (?:version |v ?)?1 1
    apache-2.0       apache (?:software )?licen[cs]e (?:version |v ?)?2(?: 0)?
    apache-2.0       apache (?:v ?)?2(?: 0)? licen[cs]ed?
    artistic-1.0     artistic licen[cs]e (?:version |v ?)?1 0
    artistic-2.0     artistic licen[cs]e (?:version |v ?)?2 0
    bsd-2-clause     bsd (?:2|two) clause(?: simplified)?(?: licen[cs]e)?
    bsd-2-clause     (?:2 clause|two clause|simplified) bsd licen[cs]e
    bsd-2-clause     freebsd licen[cs]e
    bsd-3-clause     bsd (?:3|three) clause(?: new or revised)?(?: licen[cs]e)?
    bsd-3-clause     (?:3 clause|three clause|new|revised|modified) bsd licen[cs]e
    bsd-4-clause     (?:4 clause|four clause|original) bsd licen[cs]e
    0bsd             (?:zero|0) clause bsd(?: licen[cs]e)?
    epl-1.0          eclipse public licen[cs]e (?:version |v ?)?1 0
    epl-2.0          eclipse public licen[cs]e (?:version |v ?)?2 0
    mpl-1.1          mozilla public licen[cs]e (?:version |v ?)?1 1
    mpl-2.0          mozilla public licen[cs]e (?:version |v ?)?2 0
    mit-0            mit no attribution(?: licen[cs]e)?
    cc-by-nc-nd      cc by nc nd
    cc-by-nc-sa      cc by nc sa
    cc-by-nc         cc by nc
    cc-by-nd         cc by nd
    cc-by-sa         cc by sa
    cc-by-nc-nd      (?:creative commons )?attribution non ?commercial no ?deriv(?:ative)?s?
    cc-by-nc-sa      (?:creative commons )?attribution non ?commercial share ?alike
    cc-by-nc         (?:creative commons )?attribution non ?commercial
    cc-by-nd         (?:creative commons )?attribution no ?deriv(?:ative)?s?
    cc-by-sa         (?:creative commons )?attribution share ?alike
    cc-by-nc-nd      namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?
    cc-by-nc-sa      namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
    cc-by-nc         (?:creative commons )?namensnennung nicht ?kommerziell
    cc-by-nd         (?:creative commons )?namensnennung keine ?bearbeitung(?:en)?
    cc-by-sa         (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
    cc-by-nc         (?:creative commons )?attribution pas d.utilisation commerciale
    cc-by-nd         (?:creative commons )?attribution pas de modification
    cc-by-sa         (?:creative commons )?attribution partage dans les mêmes conditions
    cc-by-nc         (?:creative commons )?(?:atribución|reconocimiento) no ?comercial
    cc-by-nd         (?:creative commons )?(?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?
    cc-by-sa         (?:creative commons )?(?:atribución|reconocimiento) compartir ?igual
    cc0              (?:creative commons )?cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
    cc0              creative commons zero
    """,
)

_NAME_RULES = _parse_rules(
    70,
    r"""
    afl              academic free licen[cs]e
    agpl             affero general public licen[cs]e
    apache           apache (?:software )?licen[cs]e
    apsl             apple public source licen[cs]e
    artistic         artistic licen[cs]e
    blueoak          blue oak model licen[cs]e
    bsd              bsd (?:style )?licen[cs]ed?
    bsl-1.0          boost software licen[cs]e
    busl-1.1         business source licen[cs]e
    cc-by            creative commons (?:attribution|namensnennung|atribución|reconocimiento)
    cddl             common development and distribution licen[cs]e
    cdla-permissive  community data licen[cs]e agreement permissive
    cdla-sharing     community data licen[cs]e agreement sharing
    cecill           cecill(?: b| c)? licen[cs]e
    cecill           licence cecill
    cern-ohl         cern open hardware licen[cs]e
    commons-clause   commons clause licen[cs]e condition
    cpal             common public attribution licen[cs]e
    cpl              common public licen[cs]e
    cpol             code project open licen[cs]e
    dl-de            datenlizenz deutschland
    ecl              educational community licen[cs]e
    edl              eclipse distribution licen[cs]e
    elastic          elastic licen[cs]e
    epl              eclipse public licen[cs]e
    etalab           licence ouverte
    eupl             european union public licen[cs]e
    fal              free art licen[cs]e
    fal              licence art libre
    fsl              functional source licen[cs]e
    ftl              freetype (?:project )?licen[cs]e
    gfdl             free documentation licen[cs]e
    gfdl             gnu lizenz für freie dokumentation
    gpl              licence publique générale(?: gnu)?
    gpl              licencia pública general(?: de)? gnu
    hippocratic      hippocratic licen[cs]e
    ipl              ibm public licen[cs]e
    isc              isc licen[cs]ed?
    lgpl             (?:lesser|library) general public licen[cs]e
    lppl             latex project public licen[cs]e
    mit              mit (?:style |x11 )?licen[cs]ed?
    mit              (?:expat|x11) licen[cs]e
    mit              unter der mit lizenz
    mit              (?:sous|bajo)(?: la)? licenc(?:e|ia) mit
    mpl              mozilla public licen[cs]e
    ms-pl            microsoft public licen[cs]e
    ms-rl            microsoft reciprocal licen[cs]e
    mulan-psl        mulan permissive software licen[cs]e
    ncsa             ncsa open source licen[cs]e
    nosa             nasa open source agreement
    npl              netscape public licen[cs]e
    odbl             open database licen[cs]e
    odc-by           open data commons attribution licen[cs]e
    ofl              open font licen[cs]e
    ogl              open government licen[cs]e
    openldap         openldap public licen[cs]e
    openrail         (?:creativeml |bigscience )?open ?rail(?: m)? licen[cs]e
    opl              open publication licen[cs]e
    osl              open software licen[cs]e
    pddl             public domain dedication and licen[cs]e
    php              php licen[cs]e
    polyform         polyform (?:noncommercial|shield|strict|small business|perimeter) licen[cs]e
    postgresql       postgresql licen[cs]e
    psf              python software foundation licen[cs]e
    qpl              q public licen[cs]e
    rpl              reciprocal public licen[cs]e
    sleepycat        sleepycat licen[cs]e
    sspl             server side public licen[cs]e
    unicode          unicode (?:inc )?licen[cs]e agreement
    unlicense        the unlicense
    upl              universal permissive licen[cs]e
    w3c              w3c software (?:notice and|and document) licen[cs]e
    zlib             zlib (?:libpng )?licen[cs]e
    zpl              zope public licen[cs]e
    """,
)

BASE_RULES = _parse_rules(
    60,
    r"""
    cc-by            cc by
    gpl              general public license
    reserved         all rights reserved
    """,
)

_STATEMENT_RULES = _parse_rules(
    60,
    r"""
    reserved         alle rechte vorbehalten
    reserved         tous droits réservés
    reserved         todos los derechos reservados
    reserved         todos os direitos reservados
    reserved         tutti i diritti(?: sono)? riservati
    reserved         alle rechten voorbehouden
    reserved         wszelkie prawa zastrzeżone
    reserved         alla rättigheter förbehållna
    gpl              general public licence
    no-training      (?:may|must|shall) not be used (?:to train|for training)(?: \S+){0,3} (?:ai|models?)
    no-training      rights for text and data mining(?: \S+){0,8} are reserved
    non-commercial   for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only
    non-commercial   not for commercial use
    proprietary      proprietary and confidential
    proprietary      confidential and proprietary
    proprietary      end user licen[cs]e agreement
    public-domain    (?:released|placed|dedicated) (?:in|into|to) the public domain
    public-domain    this (?:work|file|text|code|image) is in the public domain
    public-domain    no rights reserved
    """,
)

_MENTION_RULES = _parse_rules(
    40,
    r"""
    agpl             agpl
    lgpl             lgpl
    gpl              gnu gpl
    gpl              gpl licen[cs]ed?
    gfdl             gfdl
    eupl             eupl
    odbl             odbl
    wtfpl            wtfpl
    cc               creative commons
    cc               some rights reserved
    copyright        copyright (?:c |© )?(?:19|20)[0-9]{2}
    """,
)

LICENSE_RULES = (
    *_DECLARATION_RULES,
    *_URL_RULES,
    *_LICENSE_TEXT_RULES,
    *_EXACT_NAME_RULES,
    *_NAME_RULES,
    *BASE_RULES,
    *_STATEMENT_RULES,
    *_MENTION_RULES,
)
