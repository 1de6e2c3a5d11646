"""Training text for the license classifier: license names, standard notices and surrounding boilerplate."""


def _license_phrases(name: str) -> tuple[str, ...]:
    """Return phrases in which a short name refers to a license rather than a school, server or operating system."""
    return (
        f"{name} License",
        f"License: {name}",
        f"licensed under {name}",
        f"licensed under the {name}",
    )


def _gnu_phrases(name: str, *versions: str) -> tuple[str, ...]:
    return (
        *_license_phrases(name),
        f"GNU {name}",
        f"the {name}",
        *(f"{name} v{version}" for version in versions),
    )


# Common license names and excerpts from published notices, keyed by license family.
TEMPLATES = {
    "mit": (
        *_license_phrases("MIT"),
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
    ),
    "apache": (
        *_license_phrases("Apache"),
        "Apache v2",
        "Apache Software License",
        "Apache License, Version 2.0",
        "Apache 2.0 License",
        "SPDX-License-Identifier: Apache-2.0",
        "apache.org/licenses/LICENSE-2.0",
    ),
    "bsd": (
        *_license_phrases("BSD"),
        "2-clause BSD",
        "3-clause BSD",
        "BSD 2-Clause",
        "BSD 3-Clause",
        "BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "gpl": ("GNU General Public License", *_gnu_phrases("GPL", "2", "3")),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        *_gnu_phrases("LGPL", "2", "2.1", "3"),
    ),
    "agpl": ("GNU Affero General Public License", *_gnu_phrases("AGPL", "3")),
    "mpl": (
        "Mozilla Public License",
        "MPL-1.1",
        "MPL v2",
        "mozilla.org/MPL",
        "MPL License",
        "License: MPL",
        "under MPL",
    ),
    "cc-by": (
        *_license_phrases("CC BY"),
        *(f"CC BY {version}" for version in ("1.0", "2.0", "2.5", "3.0", "4.0")),
        "Creative Commons Attribution",
        "creativecommons.org/licenses/by",
    ),
    "cc-by-sa": (
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "creativecommons.org/licenses/by-sa",
    ),
    "cc-by-nc": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "creativecommons.org/licenses/by-nc",
    ),
    "cc-by-nd": (
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "creativecommons.org/licenses/by-nd",
    ),
    "public-domain": (
        "CC0",
        "CC0 1.0 Universal",
        "placed in the public domain",
        "released into the public domain",
        "dedicated to the public domain",
        "This is free and unencumbered software released into the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "proprietary and confidential",
        "No part of this publication may be reproduced",
    ),
}

# Synthetic boilerplate that can precede or follow any license name, so it carries no signal about the family.
NOTICE_PREFIXES = (
    "",
    "Licensed under",
    "License:",
    "Released under the",
    "Distributed under the terms of the",
    "This work is licensed under a",
    "Text is available under the",
    "Copyright (c) 2020 the authors.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the",
)
NOTICE_SUFFIXES = (
    "",
    "version 2",
    "version 3 or later",
    "4.0 International",
    "See the LICENSE file for details.",
)
CONJUNCTIONS = ("and", "or", "and the", "or, at your option, the", "with parts under")

# A rights-reserved notice often precedes a license grant, in which case the grant takes precedence.
PROPRIETARY_LABEL = "proprietary"

# Synthetic sentences that resemble license notices but match no license family.
HARD_NEGATIVES = (
    "Example Corporation End User License",
    "Open Community Public License",
    "a driving license is required",
    "the general public has all the rights",
    "seats are reserved for all guests",
    "studied at MIT and taught in public schools",
    "the Apache web server, version 2.0",
    "GNU tools and Mozilla browsers run on BSD",
    "the House of Commons praised the creative attribution",
    "sent by mail with a cc to the office in NC",
    "a public domain name",
    "permission is granted free of charge",
    "the MIT campus and an Apache helicopter",
    "a port of Apache 2.4 to the BSD kernel",
    "er kommt mit dem Zug",
    "a proprietary format for confidential files",
)
