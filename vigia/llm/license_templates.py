"""Templates for common public licenses, written in ``token_automata`` markup."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license pattern. ``kind`` is the match type: license ``name``, license ``notice`` or full ``text``."""

    label: str
    kind: str
    markup: str


_LICENSED_UNDER = "(licensed | released | distributed | published | available) under [the terms of] [the | a | an]"
_COPYRIGHT = "[copyright c <holder:12>]"


def _version_pattern(major: int, minor: str) -> str:
    return f"([version | v] {major} | v{major}) {minor}"


def _gnu_templates(
    label: str, name: str, acronym: str, major: int, minor: str = "[0]"
) -> list[Template]:
    header = f"""
        is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by
        the Free Software Foundation, [either] version {major} {minor} [of the License]
        [or at your option any later version]"""
    notice = f"{_LICENSED_UNDER} [GNU] (({name} | {acronym}) {_version_pattern(major, minor)} | {acronym}v{major} {minor})"
    return [Template(label, "notice", header), Template(label, "notice", notice)]


def _creative_commons_templates(code: str, full_name: str) -> list[Template]:
    name = f"(CC {code} | Creative Commons {full_name})"
    return [
        Template(
            f"cc-{code}-{major}.0",
            "notice",
            f"[{_LICENSED_UNDER}] {name} {major}.0 [International | Unported] [License]",
        )
        for major in (3, 4)
    ]


_MIT = f"""{_COPYRIGHT}
    Permission is hereby granted, free of charge, to any person obtaining a copy of <software:8> the "Software",
    to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
    publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
    furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice [including the next paragraph] shall be included in all
    copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
    THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND (NONINFRINGEMENT | NON-INFRINGEMENT).
    IN NO EVENT SHALL <holder:10> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
    CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
    IN THE SOFTWARE."""

_ISC = f"""{_COPYRIGHT}
    Permission to use, copy, modify, and [or] distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND <holder:8> (DISCLAIMS | DISCLAIM) ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
    INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <holder:8> BE LIABLE FOR ANY
    SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
    PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
    WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = f"""{_COPYRIGHT}
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met:
    [<bullet:1>] Redistributions of source code must retain the above copyright notice, this list of conditions and
    the following disclaimer.
    [<bullet:1>] Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
    the following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """
    [<bullet:1>] Neither the name of <holder:10> nor the names of (its | their) contributors may be used to endorse
    or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY <holder:10> "AS IS" AND ANY (EXPRESS | EXPRESSED) OR IMPLIED WARRANTIES, INCLUDING,
    BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
    IN NO EVENT SHALL <holder:10> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
    DAMAGES, INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS;
    OR BUSINESS INTERRUPTION, HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
    TORT, INCLUDING NEGLIGENCE OR OTHERWISE, ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""

_UNLICENSE = """
    This is free and unencumbered software released into the public domain.
    [Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code
    form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.]"""

_APACHE_NOTICE = f"""
    ({_LICENSED_UNDER} | licenses this file to you under the) Apache [License] {_version_pattern(2, "[0]")} [License]
    [the "License"; you may not use <work:3> except in compliance with the License]"""

_MOZILLA_NOTICE = f"""
    (This Source Code Form is subject to the terms of the | {_LICENSED_UNDER}) (Mozilla Public License | MPL)
    {_version_pattern(2, "0")}"""

_NON_COMMERCIAL = "(NonCommercial | Non-Commercial)"
_SHARE_ALIKE = "(ShareAlike | Share-Alike)"
_NO_DERIVATIVES = "(NoDerivatives | NoDerivs | No-Derivatives)"

TEMPLATES = (
    Template("mit", "name", "MIT License"),
    Template("apache", "name", "Apache License"),
    Template("gpl", "name", "General Public License"),
    Template(
        "mit",
        "notice",
        f"({_LICENSED_UNDER} MIT (License | Licence) | SPDX-License-Identifier: MIT)",
    ),
    Template(
        "apache-2.0",
        "notice",
        f"({_APACHE_NOTICE} | SPDX-License-Identifier: Apache-2.0)",
    ),
    Template("mpl-2.0", "notice", _MOZILLA_NOTICE),
    *_gnu_templates("gpl-2.0", "General Public License", "GPL", 2),
    *_gnu_templates("gpl-3.0", "General Public License", "GPL", 3),
    *_gnu_templates("lgpl-2.1", "Lesser General Public License", "LGPL", 2, "1"),
    *_gnu_templates("lgpl-3.0", "Lesser General Public License", "LGPL", 3),
    *_gnu_templates("agpl-3.0", "Affero General Public License", "AGPL", 3),
    *_creative_commons_templates("by", "Attribution"),
    *_creative_commons_templates("by-sa", f"Attribution {_SHARE_ALIKE}"),
    *_creative_commons_templates("by-nd", f"Attribution {_NO_DERIVATIVES}"),
    *_creative_commons_templates("by-nc", f"Attribution {_NON_COMMERCIAL}"),
    *_creative_commons_templates(
        "by-nc-sa", f"Attribution {_NON_COMMERCIAL} {_SHARE_ALIKE}"
    ),
    *_creative_commons_templates(
        "by-nc-nd", f"Attribution {_NON_COMMERCIAL} {_NO_DERIVATIVES}"
    ),
    Template(
        "cc0-1.0", "notice", f"({_LICENSED_UNDER} CC0 [1.0] | CC0 1.0) [Universal]"
    ),
    Template("unlicense", "notice", _UNLICENSE),
    Template("all-rights-reserved", "notice", f"{_COPYRIGHT} All rights reserved"),
    Template("mit", "text", _MIT),
    Template("isc", "text", _ISC),
    Template("bsd-2-clause", "text", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template(
        "bsd-3-clause", "text", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER
    ),
)
