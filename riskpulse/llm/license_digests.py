"""Known licence texts: digests of whole canonical texts, and short notices in words.

A licence with several digests is in use under different titles or with small
variations in its clauses.
"""

DIGESTS = {
    "34cc0e1f69eeb09df6d47bbcba3822428be0e5fc53913f52e18d0ae3bfc3cb6a": "Apache-2.0",
    "3a3685a2f119014985a8b5be23c15bfdb3339b5753e1b7c82cbe08085c6019ff": "Apache-2.0",
    "5199316c2ad4d3982fb3c3c4d95146c5b381a55eec62d6a9dc71ffb641065318": "Artistic-1.0-Perl",
    "a56fee4b2f66331ed54da4950ef9c9391453fd1490b4d8ea202bc29683bcbd30": "BSD-2-Clause",
    "21ce5e311a0ef74591e636cf6d0a236029bcaa0ee86324ac68d5748657aa8651": "BSD-3-Clause",
    "9b83d3dee0616d07b82a272dd9bf5134a9f402b750f5ee6188458073b0a32ff2": "BSD-3-Clause",
    "cc65957a28f15bbcef5b0c23770aae3bd8462cb25904250f77a812ab3b2efe15": "BSD-3-Clause",
    "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f": "CC0-1.0",
    "3629e4a182b94ac5bc383175d69ee375ef9a596b6ac7665b48e76083005e27bc": "GFDL-1.2",
    "7ff40fd5c9ba545443fe88ca6d0028977b3e6e97c4e6370e42a352832d5141a2": "GFDL-1.3",
    "dc3268f9c5452098d07cd8153b464aa4df483f71404a693f8c7ceef4c9044643": "GPL-1.0",
    "0c9af2c1e79c6461139295e44b7f27876f84cb052a955a63a1d799e4bf9cfccc": "GPL-2.0",
    "60951ae2d260ec31cd9b461e7cf50de58c1ec7c771574c9eaf662d0aabf18f04": "GPL-3.0",
    "c8fe4f8cb122ea87a27901d279a3f353ab80854e8f9f9d556d3b6e2cd279e5d2": "LGPL-2.0",
    "31c5b396b26cf79e8cf8b9456b9c281e60f9ce61057a718264364aac388d06e7": "LGPL-2.1",
    "b9d017245d5b6307f6fc2b6dc02be9744eb7e632f313cf7b809a2cd3996db0f6": "LGPL-3.0",
    "0cf21bdfd1964a97a8615e128534845826afbc887edc95aa5c925cbf64386b5c": "MIT",
    "35a446201226de6b27cfb7106d0f6c697f63bfeac2913dcf89024911e66ef164": "MIT",
    "6c833965e9ca4cf8095655005226f24fe8bf7b1605dbe513204837a7371fa127": "MIT",
    "e8febd4a9d049465c382449404dd2f61057d8e75277a73204b531c3f6e4a7ce3": "MPL-1.1",
    "92330d0d5c918271eb8af11bfd17cf43ae918aba8ec61df3e70c436e05d44720": "MPL-2.0",
    "49ce0c77b399985e6255f86ec9afa126e0d69be1e8f3e4b058e720c7b7c5eb2d": "PSF-2.0",
}

#: How notices begin, and the names of licences as notices write them.
OPENINGS = ("Licensed under", "Licensed under the", "Released under the", "Distributed under the", "Available under the",
            "This work is licensed under", "This work is licensed under the", "This software is licensed under the",
            "This project is licensed under the")
NAMES = {
    "MIT License": "MIT",
    "Apache License, Version 2.0": "Apache-2.0",
    "GNU General Public License, version 2": "GPL-2.0",
    "GNU General Public License, version 3": "GPL-3.0",
    "GNU Lesser General Public License, version 3": "LGPL-3.0",
    "GNU Affero General Public License, version 3": "AGPL-3.0",
    "Mozilla Public License, version 2.0": "MPL-2.0",
    "BSD 3-Clause License": "BSD-3-Clause",
    "BSD 2-Clause License": "BSD-2-Clause",
    "CC BY 4.0": "CC-BY-4.0",
    "CC BY-SA 4.0": "CC-BY-SA-4.0",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "CC0 1.0": "CC0-1.0",
}

NOTICES = {f"{opening} {name}": license for opening in OPENINGS for name, license in NAMES.items()}
