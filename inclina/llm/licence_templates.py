"""Text templates for licence detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence text pattern. Bracketed key phrases are required; other words add to the score.

    ``certainty`` is the score of a complete match.
    """

    label: str
    wording: str
    kind: str = "notice"
    certainty: float = 1.0


MENTION = "mention"

# Licence family names. A mention alone does not imply that the text is under that licence.
MENTIONS = (
    Template("gpl", "[GNU General Public License]", MENTION, 0.5),
    Template("apache", "[Apache License]", MENTION, 0.5),
    Template("cc-by", "[CC BY]", MENTION, 0.5),
    Template("mit", "[MIT License]", MENTION, 0.5),
)

# Short and long names of the Creative Commons attribution licences.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Names and versions of the GNU licences.
_GNU = {
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
    "agpl-3.0": ("GNU Affero General Public License", "3"),
}

# Recommended licence notices, opening sentences of licence texts, and common one-line forms.
NOTICES = (
    Template("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    Template("mit", "[under the MIT License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), [to deal in the Software "
        "without restriction], including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, are "
        "permitted provided that the following conditions are met: [Redistributions of source code "
        "must retain] the above copyright notice",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or [distribute this software for any purpose with "
        "or without fee] is hereby granted",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("cc0-1.0", "[CC0 1.0] Universal"),
    Template("all-rights-reserved", "[All rights reserved]"),
    *(
        Template(label, wording)
        for label, (name, version) in _GNU.items()
        for wording in (
            f"licensed under the [{name}, version {version}]",
            f"you can [redistribute it and/or modify] it under the terms of the [{name}] as "
            f"published by the Free Software Foundation, either [version {version} of the License]",
        )
    ),
    *(
        Template(f"cc-{short_name}-{version}", wording)
        for short_name, long_name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for wording in (
            f"licensed under [CC {short_name} {version}]",
            f"licensed under a [Creative Commons {long_name} {version}]",
        )
    ),
)

# Machine-readable tags for the labels that are SPDX identifiers.
TAGS = tuple(
    Template(label, f"[SPDX-License-Identifier: {label}]", "tag")
    for label in sorted({notice.label for notice in NOTICES} - {"all-rights-reserved"})
)

TEMPLATES = MENTIONS + NOTICES + TAGS
