"""License notice templates used by the license scanner."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

# List characters individually: Java regex uses a lookup table for single characters, but checks
# ranges sequentially for every input character.
_SEPARATORS = "".join(
    rf"\x{code:02X}"
    for code in range(128)
    if chr(code) not in string.digits + string.ascii_lowercase
)

# Matches runs of digits, a-z and non-ASCII characters. Expects lowercased text.
LICENSE_WORD_PATTERN = f"[^{_SEPARATORS}]+"


@dataclass(frozen=True)
class Template:
    """A license notice. Bracketed key phrases are required; other words only affect the score."""

    label: str
    notice: str

    def __post_init__(self) -> None:
        if not self.key_offsets:
            raise ValueError(
                f"the notice for {self.label} needs a key phrase in square brackets"
            )

    def _marked_words(self) -> list[tuple[str, bool]]:
        parts = re.split(r"[\[\]]", self.notice.encode().lower().decode())
        return [
            (word, index % 2 == 1)
            for index, part in enumerate(parts)
            for word in re.findall(LICENSE_WORD_PATTERN, part)
        ]

    @property
    def words(self) -> list[str]:
        """The words of the notice, in order."""
        return [word for word, _ in self._marked_words()]

    @property
    def key_offsets(self) -> list[int]:
        """The positions in ``words`` that belong to a key phrase."""
        return [
            offset for offset, (_, is_key) in enumerate(self._marked_words()) if is_key
        ]


# Name-only templates for the three most common license families.
LICENSE_NAMES = (
    Template("mit", "[MIT License]"),
    Template("apache", "[Apache License]"),
    Template("gpl", "[General Public License]"),
)

# Distinctive phrases from well-known license texts and file headers.
LICENSE_NOTICES = (
    Template(
        "mit", "[Permission is hereby granted, free of charge], to any person obtaining"
    ),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template("apache", "Licensed under the [Apache License, Version 2.0]"),
    Template("apache", "[SPDX-License-Identifier: Apache]-2.0"),
    Template(
        "gpl",
        "modify it under the terms of the [GNU General Public License] as published",
    ),
    Template("gpl", "[SPDX-License-Identifier: GPL]"),
    Template(
        "lgpl",
        "under the terms of the GNU [Lesser General Public License] as published",
    ),
    Template(
        "agpl",
        "under the terms of the GNU [Affero General Public License] as published",
    ),
    Template(
        "bsd", "[Redistribution and use in source and binary forms], with or without"
    ),
    Template("bsd", "[SPDX-License-Identifier: BSD]"),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or [distribute this software] for any",
    ),
    Template("mpl", "subject to the terms of the [Mozilla Public License], v. 2.0"),
    Template("epl", "made available under the terms of the [Eclipse Public License]"),
    Template("boost", "Distributed under the [Boost Software License], Version 1.0"),
    Template(
        "unlicense", "[free and unencumbered software] released into the public domain"
    ),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("cc-by", "Licensed under [CC BY 4.0]"),
    Template("cc-by", "[Creative Commons Attribution 4.0] International"),
    Template("cc-by-sa", "Licensed under [CC BY-SA] 4.0"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike] 4.0 International"),
    Template("cc-by-nc", "Licensed under [CC BY-NC] 4.0"),
    Template(
        "cc-by-nc", "[Creative Commons Attribution-NonCommercial] 4.0 International"
    ),
    Template("cc-by-nd", "Licensed under [CC BY-ND] 4.0"),
    Template("all-rights-reserved", "[All rights reserved]"),
)

TEMPLATES = LICENSE_NAMES + LICENSE_NOTICES
