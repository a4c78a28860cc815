"""Templates for the names, standard notices and terms of common licenses.

Matching ignores case and punctuation. ``[words]`` is optional, ``(these|those)`` lists alternatives, and
``<name>`` is a placeholder for arbitrary words: unbounded after a long required prefix, otherwise limited to a few.
All other words are required.
"""

from __future__ import annotations

from typing import NamedTuple

MENTION, NOTICE, TERMS = 0.5, 0.9, 1.0
"""Match confidence for a license name, a license notice and the license terms, respectively."""


class Template(NamedTuple):
    label: str
    confidence: float
    markup: str


NAME_TEMPLATES = (
    Template("gpl", MENTION, "GNU General Public License"),
    Template("apache", MENTION, "Apache License"),
    Template("cc-by", MENTION, "CC BY"),
    Template("mit", MENTION, "MIT License"),
)

_LICENSED_UNDER = "(licensed|released|distributed|published|available|provided|modify it) under [the terms of] [the|a]"
_LICENSE = "(License|Licence)"


def _gnu_template(label: str, name: str, version: str) -> Template:
    publisher = "[as published by the Free Software Foundation] [either]"
    return Template(
        label,
        NOTICE,
        f"{_LICENSED_UNDER} GNU {name} Public {_LICENSE} {publisher} version {version}",
    )


def _creative_commons_template(code: str, terms: str, version: str) -> Template:
    markup = (
        f"{_LICENSED_UNDER} (CC {code}|Creative Commons Attribution {terms}) {version}"
    )
    return Template(f"cc-{code}-{version}", NOTICE, markup)


_CREATIVE_COMMONS_TERMS = {
    "by": "",
    "by-sa": "ShareAlike",
    "by-nd": "(NoDerivatives|NoDerivs)",
    "by-nc": "NonCommercial",
    "by-nc-sa": "NonCommercial-ShareAlike",
    "by-nc-nd": "NonCommercial-(NoDerivatives|NoDerivs)",
}

NOTICE_TEMPLATES = (
    _gnu_template("gpl-2.0", "General", "2"),
    _gnu_template("gpl-3.0", "General", "3"),
    _gnu_template("lgpl-2.1", "Lesser General", "2.1"),
    _gnu_template("lgpl-3.0", "Lesser General", "3"),
    _gnu_template("agpl-3.0", "Affero General", "3"),
    *(
        _creative_commons_template(*variant, version)
        for variant in _CREATIVE_COMMONS_TERMS.items()
        for version in ("3.0", "4.0")
    ),
    Template("cc0-1.0", NOTICE, f"{_LICENSED_UNDER} [Creative Commons] CC0"),
    Template(
        "apache-2.0",
        NOTICE,
        f"{_LICENSED_UNDER} Apache ({_LICENSE} [Version] 2.0|2.0 {_LICENSE})",
    ),
    Template("mit", NOTICE, f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    Template(
        "mpl-2.0",
        NOTICE,
        f"(subject to the terms of the|{_LICENSED_UNDER}) Mozilla Public {_LICENSE} [v.|Version] 2.0",
    ),
    Template("all-rights-reserved", NOTICE, "[Copyright <holder>] All rights reserved"),
)

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: [1.] Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. [2.] Redistributions in binary form
    must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""
_BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY <holder> "AS IS"'

TEXT_TEMPLATES = (
    Template(
        "mit",
        TERMS,
        """Permission is hereby granted, free of charge, to any person obtaining a copy of <work>, to deal in the
        (Software|Materials) without restriction, including without limitation the rights to use, copy, modify,
        merge, publish, distribute, sublicense, and/or sell copies of the (Software|Materials), and to permit
        persons to whom the (Software is|Materials are) furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice [including the next paragraph] shall be included in
        all copies or substantial portions of the (Software|Materials).""",
    ),
    Template("bsd-2-clause", TERMS, f"{_BSD_CLAUSES} {_BSD_DISCLAIMER}"),
    Template(
        "bsd-3-clause",
        TERMS,
        f"""{_BSD_CLAUSES} [3.] Neither the name of <holder> nor the names of [its] contributors may be used to
        endorse or promote products derived from this software without specific prior written permission.
        {_BSD_DISCLAIMER}""",
    ),
    Template(
        "isc",
        TERMS,
        """Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    ),
    Template(
        "unlicense",
        TERMS,
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = (*NAME_TEMPLATES, *NOTICE_TEMPLATES, *TEXT_TEMPLATES)
