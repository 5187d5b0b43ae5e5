"""Templates for license detection: one-line license statements and standard notices."""

from typing import NamedTuple

# Usage categories, ordered from least to most restrictive.
# "conditional" means the grant has custom restrictions and needs manual review.
USAGES = (
    "permissive share_alike conditional no_derivatives non_commercial reserved".split()
)


class LicenseTemplate(NamedTuple):
    """A reference text for a license, named by its SPDX identifier if it has one."""

    license: str
    usage: str
    text: str


# Common aliases for each (license, usage) pair.
_LICENSE_ALIASES = {
    ("MIT", "permissive"): ["MIT License", "MIT"],
    ("ISC", "permissive"): ["ISC License", "ISC"],
    ("Apache-2.0", "permissive"): ["Apache License, Version 2.0", "Apache 2.0"],
    ("BSD", "permissive"): ["BSD License"],
    ("BSD-2-Clause", "permissive"): ["BSD 2-Clause", "2-Clause BSD License"],
    ("BSD-3-Clause", "permissive"): ["BSD 3-Clause", "3-Clause BSD License"],
    ("CC0-1.0", "permissive"): ["CC0", "Creative Commons Zero"],
    ("Unlicense", "permissive"): ["Unlicense"],
    ("MPL-2.0", "share_alike"): ["Mozilla Public License, Version 2.0", "MPL 2.0"],
    ("GPL", "share_alike"): ["GNU General Public License", "GNU GPL", "GPL"],
    ("GPL-2.0", "share_alike"): [
        "GNU General Public License, version 2",
        "GNU GPL v2",
        "GPL v2",
    ],
    ("GPL-3.0", "share_alike"): [
        "GNU General Public License, version 3",
        "GNU GPL v3",
        "GPL v3",
    ],
    ("LGPL-2.1", "share_alike"): [
        "GNU Lesser General Public License, version 2.1",
        "LGPL v2.1",
    ],
    ("LGPL-3.0", "share_alike"): [
        "GNU Lesser General Public License, version 3",
        "LGPL v3",
    ],
    ("AGPL-3.0", "share_alike"): [
        "GNU Affero General Public License, version 3",
        "AGPL v3",
    ],
    ("GFDL", "share_alike"): ["GNU Free Documentation License"],
}

# The Creative Commons licenses: abbreviation, name and usage.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "share_alike"),
    ("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non_commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"),
)

# Grant clauses of the standard notices, as published by the license stewards.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions"""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE = "This is free and unencumbered software released into the public domain."
_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""

TEMPLATES = (
    *(
        LicenseTemplate(name, usage, f"Licensed under the {alias}")
        for (name, usage), aliases in _LICENSE_ALIASES.items()
        for alias in aliases
    ),
    *(
        LicenseTemplate(
            "-".join(["CC", abbreviation, *version]),
            usage,
            " ".join([prefix, *version]),
        )
        for abbreviation, name, usage in _CREATIVE_COMMONS
        for version in ([], ["3.0"], ["4.0"])
        for prefix in (
            f"Licensed under CC {abbreviation}",
            f"Licensed under Creative Commons {name}",
        )
    ),
    *(
        LicenseTemplate(
            "-".join(["CC", abbreviation, *version]), usage, " ".join([title, *version])
        )
        for abbreviation, name, usage in _CREATIVE_COMMONS
        for version in ([], ["3.0"], ["4.0"])
        for title in (f"CC {abbreviation}", f"Creative Commons {name}")
        if version or title != "CC BY"
    ),
    LicenseTemplate("MIT", "permissive", _MIT),
    LicenseTemplate("ISC", "permissive", _ISC),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD),
    LicenseTemplate("BSD-3-Clause", "permissive", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate("Unlicense", "permissive", _UNLICENSE),
    LicenseTemplate("MPL-2.0", "share_alike", _MPL),
    LicenseTemplate("GPL-2.0", "share_alike", _GNU.format("General", "2")),
    LicenseTemplate("GPL-3.0", "share_alike", _GNU.format("General", "3")),
    LicenseTemplate("LGPL-2.1", "share_alike", _GNU.format("Lesser General", "2.1")),
    LicenseTemplate("LGPL-3.0", "share_alike", _GNU.format("Lesser General", "3")),
    LicenseTemplate("AGPL-3.0", "share_alike", _GNU.format("Affero General", "3")),
    LicenseTemplate("All-Rights-Reserved", "reserved", "All rights reserved"),
)
