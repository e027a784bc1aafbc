"""Default templates for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Licence text to match, and the ``label`` assigned to its matches.

    With ``key_phrases``, a text may match ``wording`` approximately as long as all the phrases occur nearby.
    Without them, it must contain ``wording`` word for word. Matching always ignores case and punctuation.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Phrases that identify a licence family, or the absence of a licence.
BASE_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Short names of public licences, and the standard notices recommended by their publishers.
NOTICES = (
    Template("agpl", "GNU Affero General Public License"),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache license", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        ("redistribution and use", "are permitted"),
    ),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template(
        "gpl-2.0",
        "under the GNU General Public License, version 2",
        ("gnu general public license version 2",),
    ),
    Template(
        "gpl-2.0",
        "GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
        ("gnu general public license", "version 2"),
    ),
    Template(
        "gpl-3.0",
        "under the GNU General Public License, version 3",
        ("gnu general public license version 3",),
    ),
    Template(
        "gpl-3.0",
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
        ("gnu general public license", "version 3"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "under the MIT License", ("mit license",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        ("hereby granted", "free of charge"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
)

TEMPLATES = BASE_PHRASES + NOTICES
