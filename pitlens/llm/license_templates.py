"""License text templates, by SPDX identifier.

Each template is a sentence that distinguishes a license from the others: its title, its standard
notice, a common one-line notice, or a clause from its text.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class License:
    """A license with its ``category`` and the templates used to detect it.

    A ``fallback`` license applies only if a file matches no other. A license that ``extends``
    another shares the base license's text and supersedes it when one of its own templates also
    matches.
    """

    name: str
    category: str
    templates: tuple[str, ...]
    extends: str | None = None
    fallback: bool = False


def _build_short_notices(*titles: str) -> tuple[str, ...]:
    """Build the common one-line notices for each license title."""
    prefixes = (
        "",
        "Licensed under",
        "Licensed under the",
        "This work is licensed under the",
    )
    prefixes += ("Released under the", "Distributed under the terms of the")
    return tuple(f"{prefix} {title}" for title in titles for prefix in prefixes)


def _build_gnu_license(name: str, title: str, version: str) -> License:
    notice = (
        f"you can redistribute it and/or modify it under the terms of the GNU {title} as published"
        f" by the Free Software Foundation, either version {version} of the License, or (at your"
        " option) any later version."
    )
    return License(
        name,
        "copyleft",
        (*_build_short_notices(f"GNU {title}, version {version}"), notice),
    )


def _build_cc_license(code: str, terms: str, category: str) -> License:
    titles = f"CC {code} 4.0", f"Creative Commons {terms} 4.0 International License"
    return License(f"CC-{code}-4.0", category, _build_short_notices(*titles))


LICENSES = (
    License(
        "MIT",
        "permissive",
        (
            *_build_short_notices("MIT License"),
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            ' software and associated documentation files (the "Software"), to deal in the Software'
            " without restriction, including without limitation the rights to use, copy, modify,"
            " merge, publish, distribute, sublicense, and/or sell copies of the Software, and to"
            " permit persons to whom the Software is furnished to do so, subject to the following"
            " conditions:",
        ),
    ),
    License(
        "ISC",
        "permissive",
        (
            *_build_short_notices("ISC License"),
            "Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted, provided that the above copyright notice and this"
            " permission notice appear in all copies.",
        ),
    ),
    License(
        "Apache-2.0",
        "permissive",
        (
            *_build_short_notices("Apache License, Version 2.0"),
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this'
            " file except in compliance with the License.",
        ),
    ),
    License(
        "BSD-2-Clause",
        "permissive",
        (
            *_build_short_notices("BSD 2-Clause License"),
            "Redistributions in binary form must reproduce the above copyright notice, this list of"
            " conditions and the following disclaimer in the documentation and/or other materials"
            " provided with the distribution.",
        ),
    ),
    License(
        "BSD-3-Clause",
        "permissive",
        (
            *_build_short_notices("BSD 3-Clause License"),
            "Neither the name of the copyright holder nor the names of its contributors may be used"
            " to endorse or promote products derived from this software without specific prior"
            " written permission.",
        ),
        extends="BSD-2-Clause",
    ),
    License(
        "MPL-2.0",
        "copyleft",
        (
            *_build_short_notices("Mozilla Public License Version 2.0"),
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    _build_gnu_license("GPL-2.0", "General Public License", "2"),
    _build_gnu_license("GPL-3.0", "General Public License", "3"),
    _build_gnu_license("LGPL-2.1", "Lesser General Public License", "2.1"),
    _build_gnu_license("LGPL-3.0", "Lesser General Public License", "3"),
    _build_gnu_license("AGPL-3.0", "Affero General Public License", "3"),
    _build_cc_license("BY", "Attribution", "permissive"),
    _build_cc_license("BY-SA", "Attribution-ShareAlike", "copyleft"),
    _build_cc_license("BY-ND", "Attribution-NoDerivatives", "restricted"),
    _build_cc_license("BY-NC", "Attribution-NonCommercial", "restricted"),
    _build_cc_license("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    _build_cc_license(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"
    ),
    License("CC0-1.0", "public-domain", _build_short_notices("CC0 1.0 Universal")),
    License(
        "Unlicense",
        "public-domain",
        ("This is free and unencumbered software released into the public domain.",),
    ),
    License(
        "LicenseRef-Proprietary", "restricted", ("All rights reserved.",), fallback=True
    ),
)
