"""Default notice templates for licence scanning."""

from dataclasses import dataclass
from itertools import product


@dataclass(frozen=True)
class Notice:
    """A standard licence notice and the key phrases a text must contain to match it."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases that identify a licence family regardless of context.
FAMILY_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# GNU licences as (label, title, versions).
_GNU_LICENSES = (
    ("gpl", "GNU General Public License", ("2", "3")),
    ("lgpl", "GNU Lesser General Public License", ("2.1", "3")),
    ("agpl", "GNU Affero General Public License", ("3",)),
)

# Creative Commons licences (abbreviation to full name) and their versions.
_CC_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ("2.0", "3.0", "4.0")

# Official titles and opening sentences of other common licences.
_OTHER_NOTICES = (
    Notice("apache-2.0", "Apache License, Version 2.0", ("Apache License", "2.0")),
    Notice(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        ("Apache License", "2.0"),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Notice("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Notice("mit", "under the MIT License", ("MIT License",)),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("is hereby granted, free of charge", "without restriction"),
    ),
    Notice(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Notice("rights-reserved", "All rights reserved", ("All rights reserved",)),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)


def standard_notices() -> list[Notice]:
    """Return notices for the GNU, Creative Commons and common permissive licences, plus "All rights reserved"."""
    notices = list(_OTHER_NOTICES)
    for family, title, versions in _GNU_LICENSES:
        for version in versions:
            label, phrases = f"{family}-{float(version)}", (title, f"version {version}")
            header = f"under the terms of the {title} as published by the Free Software Foundation, either"
            notices += [
                Notice(label, f"{prefix} version {version}", phrases)
                for prefix in (title, header)
            ]
    for (short_name, full_name), version in product(_CC_LICENSES.items(), _CC_VERSIONS):
        for name in (
            f"CC {short_name} {version}",
            f"Creative Commons {full_name} {version}",
        ):
            notices.append(Notice(f"cc-{short_name.lower()}-{version}", name, (name,)))
    return notices
