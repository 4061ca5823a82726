"""Default text templates for license scanning."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text and its label. If ``exact`` is set, the text must match word for word."""

    label: str
    text: str
    exact: bool = False


# Names of the four most common license families.
FAMILY_NAMES = (
    Template("gpl", "GNU General Public License", exact=True),
    Template("apache", "Apache License", exact=True),
    Template("cc-by", "CC BY", exact=True),
    Template("mit", "MIT License", exact=True),
)

# Names of additional licenses and of variants that restrict reuse.
OTHER_NAMES = (
    Template("agpl", "GNU Affero General Public License", exact=True),
    Template("lgpl", "GNU Lesser General Public License", exact=True),
    Template("gfdl", "GNU Free Documentation License", exact=True),
    Template("mpl", "Mozilla Public License", exact=True),
    Template("cc-by-nc", "CC BY-NC", exact=True),
    Template("cc-by-nd", "CC BY-ND", exact=True),
    Template("cc-by-sa", "CC BY-SA", exact=True),
    Template("cc0", "CC0 1.0 Universal", exact=True),
    Template("all-rights-reserved", "All rights reserved", exact=True),
)

# Standard license notices. Fuzzy-matched, as they are often reflowed, shortened or lightly edited.
NOTICES = (
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = FAMILY_NAMES + OTHER_NAMES + NOTICES
