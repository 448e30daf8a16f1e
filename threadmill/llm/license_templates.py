"""Notice templates for detecting a document's licence."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product


@dataclass(frozen=True)
class Template:
    """A licence notice, its label, and the key phrases that a match must contain verbatim.

    Without key phrases, the whole notice is required, so only an exact occurrence matches.
    """

    label: str
    notice: str
    key_phrases: tuple[str, ...] = ()


# Phrases that identify a licence regardless of context.
EXACT_PHRASES = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

# Standard notices for common public licences.
NOTICES = (
    Template(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        ("Affero General Public",),
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template("apache-2.0", "Apache License 2.0", ("Apache License 2.0",)),
    Template(
        "apache-2.0", "SPDX-License-Identifier: Apache-2.0", ("Identifier: Apache-2.0",)
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        ("Redistribution and use", "source and binary forms"),
    ),
    Template(
        "cc-by",
        "licensed under a Creative Commons Attribution License",
        ("Creative Commons Attribution",),
    ),
    Template("cc0", "CC0 1.0 Universal Public Domain Dedication", ("CC0 1.0",)),
    Template(
        "gpl-3.0",
        "licensed under the GNU General Public License, version 3",
        ("GNU General", "version 3"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ("distribute this software for any purpose", "with or without fee"),
    ),
    Template(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ("Lesser General Public",),
    ),
    Template("mit", "Released under the MIT License", ("MIT License",)),
    Template("mit", "SPDX-License-Identifier: MIT", ("Identifier: MIT",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ("Permission is hereby granted", "free of charge"),
    ),
    Template(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered software",),
    ),
)

# Creative Commons conditions beyond attribution, with their alternative spellings and valid combinations.
CC_CONDITIONS = {
    "nc": ("NonCommercial", "Non-Commercial"),
    "nd": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
    "sa": ("ShareAlike", "Share Alike"),
}
CC_VARIANTS = ("nc", "nd", "sa", "nc-nd", "nc-sa")

# SPDX identifiers that match even without the SPDX-License-Identifier prefix.
SPDX_IDENTIFIERS = (
    "AGPL-3.0",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "GPL-2.0",
    "GPL-3.0",
    "LGPL-2.1",
    "LGPL-3.0",
    "MPL-2.0",
)


def _generate_family_templates() -> Iterator[Template]:
    for variant in CC_VARIANTS:
        yield Template(
            f"cc-by-{variant}", f"Licensed under CC BY-{variant}", (f"CC BY-{variant}",)
        )
        for spellings in product(*map(CC_CONDITIONS.get, variant.split("-"))):
            name = f"Attribution-{'-'.join(spellings)}"
            yield Template(
                f"cc-by-{variant}", f"licensed under a Creative Commons {name}", (name,)
            )
    for identifier in SPDX_IDENTIFIERS:
        yield Template(
            identifier.lower(), f"SPDX-License-Identifier: {identifier}", (identifier,)
        )
    for version in (2, 3):
        header = f"GNU General Public License as published by the Free Software Foundation, either version {version}"
        yield Template(
            f"gpl-{version}.0",
            header,
            ("GNU General Public", f"either version {version}"),
        )


TEMPLATES = (*EXACT_PHRASES, *NOTICES, *_generate_family_templates())
