"""Matching templates for common licence names, notices and full texts."""

from typing import NamedTuple

NAME = "name"
NOTICE = "notice"
FULL_TEXT = "full text"


class LicenseTemplate(NamedTuple):
    """A pattern in ``token_automaton`` markup, with the label assigned to matching text."""

    label: str
    kind: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f'<<var;name="wording";match="{"|".join(alternatives)}">>'


_HOLDER_MARKUP = '<<var;name="holder";match=".+">>'
# The copyright line only affects where a match starts, not whether the licence matches. Without
# the word limit, it would consume all text since an earlier mention of copyright.
_COPYRIGHT_MARKUP = _optional('Copyright <<var;name="copyright";max_words="30">>')
_BULLET_MARKUP = _optional(_one_of("1", "2", "3", "a", "b", "c"))
_LICENSE_WORD_MARKUP = _one_of("license", "licence")
_LICENSED_UNDER_MARKUP = f"""{_one_of("licensed", "licenced", "released", "distributed", "published", "available")}
    under {_optional("the terms of")} {_optional(_one_of("the", "a"))}"""


def _version_markup(version: str) -> str:
    return f"{_one_of(f'version {version}', f'v {version}', f'v{version}', version)} {_optional('0')}"


# Names of the four most common licence families.
NAME_TEMPLATES = (
    LicenseTemplate("gpl", NAME, "GNU General Public License"),
    LicenseTemplate("apache", NAME, "Apache License"),
    LicenseTemplate("cc-by", NAME, "CC BY"),
    LicenseTemplate("mit", NAME, "MIT License"),
)

# GNU licences as (abbreviation, title variant, version).
_GNU_LICENSES = (
    ("gpl", "", "2"),
    ("gpl", "", "3"),
    ("lgpl", "Lesser", "2 1"),
    ("lgpl", "Lesser", "3"),
    ("agpl", "Affero", "3"),
)
# Creative Commons licence codes and the full name of each condition.
_CREATIVE_COMMONS_CODES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CREATIVE_COMMONS_CONDITIONS = {
    "by": "Attribution",
    "sa": _one_of("ShareAlike", "Share Alike"),
    "nd": _one_of("NoDerivatives", "No Derivatives", "NoDerivs"),
    "nc": _one_of("NonCommercial", "Non Commercial"),
}


def _gnu_notices(
    abbreviation: str, variant: str, version: str
) -> list[LicenseTemplate]:
    label = f"{abbreviation}-{version.replace(' ', '.') if ' ' in version else version + '.0'}"
    publisher = _optional(
        f"as published by the Free Software Foundation {_optional('either')}"
    )
    titles = (
        f"GNU {variant} General Public {_LICENSE_WORD_MARKUP} {publisher}",
        _optional("GNU") + abbreviation,
    )
    return [
        LicenseTemplate(
            label, NOTICE, f"{_LICENSED_UNDER_MARKUP} {t} {_version_markup(version)}"
        )
        for t in titles
    ]


def _creative_commons_notices(code: str, version: str) -> list[LicenseTemplate]:
    full_name = " ".join(
        _CREATIVE_COMMONS_CONDITIONS[condition] for condition in code.split("-")
    )
    titles = (f"CC {code}", f"Creative Commons {full_name}")
    label = f"cc-{code}-{version}"
    return [
        LicenseTemplate(
            label, NOTICE, f"{_optional(_LICENSED_UNDER_MARKUP)} {t} {version}"
        )
        for t in titles
    ]


NOTICE_TEMPLATES = (
    *(notice for gnu_license in _GNU_LICENSES for notice in _gnu_notices(*gnu_license)),
    *(
        notice
        for code in _CREATIVE_COMMONS_CODES
        for version in ("2.0", "3.0", "4.0")
        for notice in _creative_commons_notices(code, version)
    ),
    LicenseTemplate(
        "cc0-1.0",
        NOTICE,
        f"{_optional(_LICENSED_UNDER_MARKUP)} CC0 1.0 {_optional('Universal')}",
    ),
    LicenseTemplate(
        "apache-2.0",
        NOTICE,
        f"{_LICENSED_UNDER_MARKUP} Apache {_optional(_LICENSE_WORD_MARKUP)} {_version_markup('2')}",
    ),
    LicenseTemplate(
        "mit", NOTICE, f"{_LICENSED_UNDER_MARKUP} MIT {_LICENSE_WORD_MARKUP}"
    ),
    LicenseTemplate(
        "mpl-2.0",
        NOTICE,
        f"the Mozilla Public {_LICENSE_WORD_MARKUP} {_version_markup('2')}",
    ),
    LicenseTemplate(
        "unlicense",
        NOTICE,
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("all-rights-reserved", NOTICE, "All rights reserved."),
)

# Full texts of the short permissive licences, as published.
_MIT_TEXT = f"""{_optional("MIT License")} {_COPYRIGHT_MARKUP}
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")}
    shall be included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL {_HOLDER_MARKUP} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
    LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
    CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_TEXT = f"""{_optional("ISC License")} {_COPYRIGHT_MARKUP}
    Permission to use, copy, modify, and {_optional("or")} distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER_MARKUP} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
    {_HOLDER_MARKUP} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
    WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
    NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = f"""{_COPYRIGHT_MARKUP}
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {_BULLET_MARKUP} Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    {_BULLET_MARKUP} Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_NO_ENDORSEMENT = f"""
    {_BULLET_MARKUP} Neither the name of {_HOLDER_MARKUP} nor the names of its contributors may be used to endorse
    or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = f"""
    THIS SOFTWARE IS PROVIDED BY {_HOLDER_MARKUP} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
    BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
    PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {_HOLDER_MARKUP} BE LIABLE FOR ANY DIRECT, INDIRECT,
    INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
    PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
    INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
    LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
    SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

FULL_TEXT_TEMPLATES = (
    LicenseTemplate("mit", FULL_TEXT, _MIT_TEXT),
    LicenseTemplate("isc", FULL_TEXT, _ISC_TEXT),
    LicenseTemplate("bsd-2-clause", FULL_TEXT, _BSD_CONDITIONS + _BSD_DISCLAIMER),
    LicenseTemplate(
        "bsd-3-clause",
        FULL_TEXT,
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
)

TEMPLATES = (*NAME_TEMPLATES, *NOTICE_TEMPLATES, *FULL_TEXT_TEMPLATES)
