"""Default templates for license scanning."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A phrase that identifies a license. `base` marks templates that simply name the license."""

    label: str
    text: str
    base: bool = False


# License names, followed by excerpts from public license notices.
TEMPLATES = (
    LicenseTemplate("mit", "under the mit license", base=True),
    LicenseTemplate("apache-2", "apache license version 2", base=True),
    LicenseTemplate("cc-by-nc", "cc by nc", base=True),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "apache-2", "You may not use this file except in compliance with the License"
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
