"""Known licence texts by their blocks between empty lines.

Each text has the first 16 digits of the digests of its canonical blocks. Titles and
other blocks of up to five words are left out, as they differ between copies.
"""

BLOCKS = (
    ("Apache-2.0", """
        0a1c56a3563d8250 0ee16927b7e52109 0fb2aaba4582f3a0 21b8bd00368055c9 268ef0e7c99876c1 3f979f4e84fa3ba7 47299056c1de372c
        4f384465379f1411 547aec9dbe988725 56a893e280498539 5d09230c0c4a8eff 7e3a563f7dc2cd35 8c65e6dbd0943fbd 93e3687e4f6d3361
        9829ebc489352533 a6977de03549cc3e b6f8c70ae414c2b1 b9536b1bb1f0c98d c413f6566eac09de c4ddcd6defb95e2a cba549542a8ced79
        d2de18edc2f38c47 e35324b03da62fb3 e763de90a530e9d3 f3f9045f0f0f2ef0
    """),
    ("Apache-2.0", """
        0a1c56a3563d8250 0ee16927b7e52109 0fb2aaba4582f3a0 1a016522c548cfe6 21b8bd00368055c9 25e4a6e9184ac4b7 268ef0e7c99876c1
        3f979f4e84fa3ba7 47299056c1de372c 4f384465379f1411 547aec9dbe988725 56a893e280498539 57851aab583fee18 5d09230c0c4a8eff
        7e3a563f7dc2cd35 8c65e6dbd0943fbd 93e3687e4f6d3361 9829ebc489352533 a2de95836877fefc a6977de03549cc3e b6f8c70ae414c2b1
        b9536b1bb1f0c98d c413f6566eac09de c4ddcd6defb95e2a cba549542a8ced79 d2de18edc2f38c47 e260c3d164c6de14 e35324b03da62fb3
        e763de90a530e9d3 f3f9045f0f0f2ef0
    """),
    ("Artistic-1.0-Perl", """
        00e575f715b4a22c 026f1b877db2f067 0436fb927d3357b7 0570358f9b20d050 0c91fee77771917d 1090ca30e4f915ac 1d49793201788f39
        26a5036b90c50f37 3534263bbbb78520 365d8a0ba44740a6 4f85cbbd7a5ceb2a 582b3c1d9c5b3e79 65a0d0e8ffba6ce6 83b94dc94cd1c404
        87118e56b15cdee9 935483456caf8461 9c1db0e3aefd5f6f b5b1adc2af5a4020 cbc8ba0d7705ff60 cc41408ae87eb3cf cea9256897c4d377
        d12e38e2e59a5f69 ef4728095fa172fd f0972b40700cb959
    """),
    ("BSD-2-Clause", """
        05a8cf32673bea25 34ab2952b7b5e221 48ac8ca1db378045 8840ecd4fe6d52fd
    """),
    ("BSD-3-Clause", """
        9d084adfa7789ee2 b088bb5ec8bc8df2
    """),
    ("BSD-3-Clause", """
        02cadc7ac61e871f 05a8cf32673bea25 34ab2952b7b5e221 48ac8ca1db378045 8840ecd4fe6d52fd
    """),
    ("CC0-1.0", """
        025b47838add4cda 24279893481296e4 4b66fb51100879ed 4ed62e34c78f973f 6306d25106a15ca1 79957adc11167b72 7bb1f35145966566
        8adae8faa63004b2 a30e11290a86a38b
    """),
    ("GFDL-1.2", """
        00cc1e2bd0b26b12 0727f47bb2ef0ba9 0c5102e87c13f076 0fa0e2cb0c6950d0 1fb18fdc326175db 22036bf8d3f282ab 239670a0259b716f
        24d6e1842e3832c2 31b4d47ff2fe9e0c 3c77bf4976824ca6 564fd5f39cd323d7 58f56917d10a4e25 5fa0dda07cb5184c 60071d799f0ce331
        60f7c0363c8a6ab4 6624bef9fb98ef78 6706780d5092660e 6fc07465c3981292 70b167b78b2b831b 7235eb1fa53d96ab 737156634ce6acd5
        7dc48d09082c73e4 8066fbfc0c2250e9 8348e7c372ee0b6e 86c5d5251aff2698 8fdbf25ee440a6f4 967dc89b2ca094fa 967fa6e4b38f0fa3
        976618724355880e 9904d6725b29e567 9d86589040c61bed a8ddb7c64b04ae7f aa518b451569f5c9 aa5b684158f44eac ab50b2e007d22043
        b48a77bf944b0aaa bd225944db54f562 c746f66f38ddbac2 cbc68a20fa863fbf d093a38219ee3a62 d60dc25808aeea04 db6eb9a432fd54ed
        e305540b82dc9c79 e4a1e57f9f435965 edac903f23b3d0b3 fd2655b934552b93 ffd9cbb86b506d4e
    """),
    ("GFDL-1.3", """
        00cc1e2bd0b26b12 01e8cce56c903594 0727f47bb2ef0ba9 0fa0e2cb0c6950d0 16a51a97bd838fa6 184a06ef656852f2 1fb18fdc326175db
        22036bf8d3f282ab 239670a0259b716f 24d6e1842e3832c2 24f308654a453048 2cc7a63a4eadd66b 31b4d47ff2fe9e0c 3c77bf4976824ca6
        4d1357dd6aa8c413 506041ca9ad197f0 564fd5f39cd323d7 58f56917d10a4e25 5fa0dda07cb5184c 60f7c0363c8a6ab4 6624bef9fb98ef78
        6706780d5092660e 6fc07465c3981292 70b167b78b2b831b 7235eb1fa53d96ab 737156634ce6acd5 74eb38dcc2fd424f 7dc48d09082c73e4
        8066fbfc0c2250e9 8348e7c372ee0b6e 8fdbf25ee440a6f4 967dc89b2ca094fa 967fa6e4b38f0fa3 976618724355880e 9904d6725b29e567
        9d86589040c61bed a8ddb7c64b04ae7f aa518b451569f5c9 aa5b684158f44eac b48a77bf944b0aaa bd225944db54f562 beeb7b93c5a18115
        c08fa05f3d7942d4 c746f66f38ddbac2 c8c896e6237ecf0a cbc68a20fa863fbf d60dc25808aeea04 db6eb9a432fd54ed e2e54aec5f73259d
        e305540b82dc9c79 e4a1e57f9f435965 e9809a959d6872db eb58cb6f044c60d9 edac903f23b3d0b3 fd2655b934552b93 ffd9cbb86b506d4e
    """),
    ("GPL-1.0", """
        01131c0179b35dce 08d075679ff0963d 0bc63cb4708b8235 0ce51885233fe93b 144d18d8c9114c3d 18442fdb3a23bbb1 2614cc0e65f19197
        3153b45862d1631a 3722cc84c57c8b17 3f17afaeecb04ac0 462f3aebc0452620 47c0c82313f5cb7f 489453ddee0892ad 4a0cc55ae79ab133
        4b3a2f51074477b0 515fafa944a43425 55671c01e5247c98 6ca5ed8e00214b17 71a836946d04826a 78be0ce2ec46e15d 7b73ffd7af740201
        7ea3490cd136e23f 81b82df18e626ad4 849b89b04efd12b4 856c42764e520562 89e4049c2f963f84 9301061e12f77380 974775a7b27c790c
        993b6c85b234602a a7c5aac798847537 aaf9385eedc0e879 b304eb4eccc2a9bf b3143badf03a3c8e b33bf005fcddb6df b56a5e74095a5a82
        b9f35bfe8b9b4d91 babf4896388ec979 be346c0ff74cda72 c0924fa00f68b8b4 c3e77bdf9faec825 cf78ecfaae7061a5 d1b05ba3f5bdc7b1
        d6e670864a87d967 d81bd23f436f9383 db886688a80548c4 dbacc6de58570af1 fd67f194410e0432
    """),
    ("GPL-2.0", """
        00e71c0fd4099ba4 08d075679ff0963d 0f2c9ea9e20fb472 134e8ecabacb867e 15226fa504a23514 18442fdb3a23bbb1 1c7df6a7b7b0ab74
        1d31b6060ac2bf08 1f4bbc5844c13cb6 21c61a19e4243518 2614cc0e65f19197 2d5954b33de95faf 30718481a7d53d30 3153b45862d1631a
        3da8fe3ce0fa4666 40c62f66b64726ec 412f56d60a5b8213 482b6b93621af9bc 5c6b7793629f6628 607be3165e4f7969 6aa321efd90694f9
        6f4a99d92d5fa6c3 719b3bfcf5bd10a4 73b9d40c6b6c93a0 77bfe530c2d8ed4d 78be0ce2ec46e15d 7ea3490cd136e23f 807b9de61bc06941
        81b82df18e626ad4 854448fa7d3934cc 92c00e6c4f780933 98cbb7ed55bb5d07 9e7e4b1a40dd0f2b a0c65833a9a85f46 adc9258d0c598ca8
        ae447415c255f2a3 b1e466c20b4614a3 b1ec7f09b7927665 b37d69ead60104eb b56a5e74095a5a82 b95bada32fe67085 b9f10dab996eae3d
        babf4896388ec979 be346c0ff74cda72 bf0481752e479f66 c0924fa00f68b8b4 c20ee2b91266866b ccca24795f5ec24a cd9b66accd2db4a8
        d096b5b4197a10a6 d90515934d946904 de976b4891cc7df3 e143425c621a291b f3207b47b487e853 f916631d736b4a41 fd67f194410e0432
    """),
    ("GPL-3.0", """
        03816aac4adece42 04baf379f745729f 05098ff75cb75429 05f64e29bad26d6b 0787b051d094d61e 08d075679ff0963d 11a117bba57869bd
        136fd365f4de7a49 16bb8dc9fdb62fa6 19c7090173e00468 1fda13a050511ac9 20acb9b739d7fabc 23aac8385ddb1ddc 24f2ebd7aab34e19
        268c4a0109d675d6 2aa625a9d7c8d410 2b168657ca31a74a 2e959c6c86d7b151 3153b45862d1631a 3179fc4f9f6caa46 327623fbd06861cd
        328c8bc1e86822cc 35c5f7f8a5ed6586 3729d8742035c977 38c710ce967ceb8f 3c94d1e6a1aff484 3df6d95e0b8234cc 3fc11371b34c462b
        4036053d1f41aee3 425dca8dae1f1181 4889ac662be541e7 48a4d882922a1199 4ac5e4bab22b1ba9 4c3f0c3855f9e83b 5007b9bb186ba0fc
        505a392545b156c4 52613b43b56eda26 57ada9bd1ce567e4 5a5d4ad978e26753 5d2681324e10799f 5d90cf132c255b45 5ede777885330378
        5ef37b771ae0f903 6055e3311c73858c 64b202428e57cc43 64b56fcb218f246b 6d15c5ae6008f429 6e67505a441cb5c0 75b2a83776c2b4a0
        77bfe530c2d8ed4d 78be0ce2ec46e15d 78d5ed94fb183f06 7baa0d94368b20b1 7bcc74a18ac967a9 7d51c00299f5e4bd 7e069d3a37eb6668
        7f49f94647264c58 83aabbe7a37177e7 872bf1b550640b58 8752831a938e02c9 89f1c89236bcfd32 8c10a55f337b04f9 90ad9ebc76c2db25
        9204574967ff29bd 948de36472b5ccfc 958afff48b9e0e48 9723136bed1b37e9 97a663720b2ffcb0 98921254b0871527 9aa2eeabf1930117
        9e2e62c9027ff561 a525092d6bd6c261 a700c02424bcafa0 a734c82252487b89 a8eebdf652d28341 a942b4a658f4ba3d aaf9385eedc0e879
        acc29d84983737ae b38fdc5dc3470395 b56a5e74095a5a82 b596e61fb1ef384b b620aabcc5545563 b73a5538d4f7abca b793c33bbc9c0c88
        b9bc58918452a1fb bd7567aa51c123c6 bffbad0d5473219c c58a22e2ba402d9f c8c896e6237ecf0a c8de9555173fa543 cd9b66accd2db4a8
        cf4e80eb3932af36 d1f8376f7d463f69 d40279e18ca6d3e7 dcd3c6fcca231313 e0bf7038393e1b5d e14afa7c47e95e34 e1efdd7f3eb2b067
        e2f4306c1ca460ce e7306aaa55f290f9 e9809a959d6872db ea7b4aa09d092b42 ef0b400f97b30948 f04c738485d21da8 f2f329f3fb35a25b
        f77f6a4784052693 fc5b5a811d398a7d fe5917ab958d08d2
    """),
    ("LGPL-2.0", """
        05bccf7dd5fab152 0668cd4435e307af 08d075679ff0963d 09aaa6cb05fc5cde 0ba96305040a353c 12a2e33e6fad236c 1703bfbae577e29c
        1c7df6a7b7b0ab74 25850e381f9e944e 270f41e760b986fd 29f2f9b62d6cc835 2c968c2ad5141382 2f6d11746fe6b257 39dd2def86ea2f92
        3c276b26f93a42a7 3d9c0010d97d6255 412f56d60a5b8213 434bff3d80b2ae2e 435145b7fdae75a9 4387b3a84b6b6f79 485cf69b3d75a28b
        5016ac9e798f8c82 55737b258225fbb1 57445853186ec93f 57ab0f497a9d1fcb 57de73381522a9cf 5b40378b7726b958 5e21974f98c720ee
        5fb582937f208d33 636d1a98fee11fad 645dc1834f709bbf 64ae52a6226f186d 676f40ff34199fd7 6cf6fa34c8113bce 6e09190972dbd1d8
        6e76c4058edf07dc 711e6b8bdcaaa926 713062b3fc3139b2 722b02361f9e47be 72363341dba43e00 7b23bfa22220c7a8 7e4654534613475d
        7f1d44837d33a4a7 831f8304f03b197a 84709cd6c5f17187 886f2a656c203fe8 8a0fc1e79caf5ca9 8cffc61b738700f8 91986c51411ac1c4
        93e69e44fa77c315 95cef4f7d3c9c92d 9a4157c8c233704c 9b39b37569698508 a18454e7545be733 a5c6969f1877bc0c aedf03c14e2d23b5
        b3143badf03a3c8e b37d69ead60104eb b4e6605c47c8158e b5a03743c4f8d890 b5ba0baad0e2eb1d b9709f9d4efbb789 b9f10dab996eae3d
        bca0cb858ea41e06 bd7a2f804d6df8bc c52ed85fba3d5f9e c8aed4b5af7a476f ce1af8e971cccca2 d096b5b4197a10a6 db4b01ffe10ceb82
        df16be5d61be8f04 e36386486386b0d2 e759780161ddf548 e7bc631f142e338a ed241ee0e0a4a48c edd027ab1f783446 f3207b47b487e853
        f37c520a24f9d45f f380dfc6d56253d8 ff71cb100cc18ec6
    """),
    ("LGPL-2.1", """
        042734f3502015bb 05bccf7dd5fab152 08d075679ff0963d 09aaa6cb05fc5cde 0ab2aee6698ffe3a 0b5791b5de5290e4 0c21029ef774f22a
        1703bfbae577e29c 17a697a5488dd693 1c7df6a7b7b0ab74 25850e381f9e944e 270f41e760b986fd 29ec30bf0b22bee9 29f2f9b62d6cc835
        2c968c2ad5141382 2f6d11746fe6b257 3402351ace442e10 3c276b26f93a42a7 3d57786e94c9a5b3 3d9c0010d97d6255 40499a7b1b07cadc
        412f56d60a5b8213 434bff3d80b2ae2e 4387b3a84b6b6f79 485cf69b3d75a28b 4b5c9dc7aa76f30d 4d21c5a872aa63a2 5259ec0f1ad2d257
        57445853186ec93f 57ab0f497a9d1fcb 57de73381522a9cf 5b40378b7726b958 5e21974f98c720ee 6353fefe0c7afa80 636d1a98fee11fad
        645dc1834f709bbf 676f40ff34199fd7 6be95ca584d5f3c9 6cf6fa34c8113bce 70378b4f70a5d005 711e6b8bdcaaa926 72363341dba43e00
        7b23bfa22220c7a8 7e4654534613475d 886f2a656c203fe8 8a0fc1e79caf5ca9 8cffc61b738700f8 91986c51411ac1c4 93e69e44fa77c315
        95cef4f7d3c9c92d 9c1674cdc86c13b6 9cc6e831f13a49d1 a18454e7545be733 a1aefb8e0be41ba7 a559932796881da4 a5c6969f1877bc0c
        abf5ce0ff69a649d ac8bbba8588aae29 aedf03c14e2d23b5 b0ab9b33fee6ee78 b3143badf03a3c8e b37d69ead60104eb b5a03743c4f8d890
        b5ba0baad0e2eb1d b5e1488a0450a630 b8b7599e59c002ba b9709f9d4efbb789 bca0cb858ea41e06 bd7a2f804d6df8bc bda22e706978307f
        c52ed85fba3d5f9e d096b5b4197a10a6 e2b6a347383794e0 e36386486386b0d2 e7bc631f142e338a ed241ee0e0a4a48c edd027ab1f783446
        efe254f491203d38 f0f621274247d6f3 f3207b47b487e853 fb3e47ab94769a57 ff71cb100cc18ec6
    """),
    ("LGPL-3.0", """
        01877aaa187a6c6c 064db1bbaf9e169d 10e4a8df1fa179d7 150d8adfe1c86247 1ca2719c924a7f14 3e3be73a4b0f3888 59dd7d0706eec4ca
        5e11e4ba8a3985b0 5eef5ea3f95d46e0 671ebff08fefac21 74cdd819b81b1f03 751b845af7e51e29 7ab37d4c63c5f3a7 7e1396f1f76dca5a
        8570e1cb50c5cf3d 8ab76054087ba616 945bd67362876542 9763f852c13d94ff aaf9385eedc0e879 b52c3ae7fb4ccd54 bd42dad5c30b835b
        c5cd7709e49348df c818feae5c80c052 c8eeb0a2aca6f448 cfcca956e2b61d87 d5aefdc989d93e28 dd152927268782bd e78ae662b52b0c4a
        eb0ce365923cea37 f34637b5f40048e0 f44418ffc4071a8b fb31a8ea93295b99 fcb2de215b897525
    """),
    ("MIT", """
        3f45def1376d8af2 5b8309427775abd8 abe56d1a9303801c
    """),
    ("MPL-1.1", """
        0255bddf45fe2865 04cbfb77fcba3c3c 0658c2074d60a424 067885076c8a6543 08dafd61a0090295 09914ade7aceb413 0d148a33e9d4b06d
        1c382a05abaee525 1f8291b987435347 21323d5f93a8603e 21a428cf27b6193a 28c8492c65585248 2b1cd3c7f6b88e66 2ce9481b0bb5c4e6
        390217f7298a3eba 3d31d9444dc03408 42498ceb64f2e4fc 4cae24a209681d34 4d3226e39b1ee881 4da4d44b22e6814c 549e880914ad177a
        5506b6ffaafd861b 5cfb87db5d0e82bb 618e3c9e356b9457 68b12b150fead6a4 70c8f00061a83228 743f958295e7a473 784dea8d8b9daeee
        789aac3be02d2796 794fd5eb1c2ca7c9 7e5865bd09b77f81 816aaf7ac0cad872 90b4b749b076c142 92ec58b2c60eb8b2 941e37c93ccbe41c
        a0db69e0debddb9b a83be976bb8ebf47 b0dc50976a6d7e1e b11defba38fb9554 b15c522cf4da11b4 b74e38dce60c6ae1 b834c67d58a2858a
        bff9b417bdba878d c0f776ff6d46055e c555d9756875f42b c5ccb77f8b4c152c c9a03cbeb33a65bd caa317a10b906f38 cda48627661d080f
        d17c5832bf719ce6 d77cea491aebf690 dd466a2dd9e5ede6 e0d8e5a528bbb515 e274b19df20ea435 ecbd28fad7c006fe f640e6314a3d75e4
        fa7712d6f89f80c4 fd1487e6e2280586 fef9a27180aedee9
    """),
    ("MPL-2.0", """
        043a6c4738b83dea 095412a22594f4c1 099e76f836215c70 104fe6d9b7e0b3cd 11ab4afe25ec76ce 1273d50d9648f2ee 192cd0dec764b254
        1971f834cdb3ecf1 20281eda8d9e7c09 2069e4b053691522 206a6eeb809cb447 20c69f56f0dadf10 21a428cf27b6193a 2744fc433cef54f7
        2a82dcf2744321bc 2b22b24db09f15d0 35da3b0833da2e56 36ffb0ce5664cfb8 403d25e7bb4e6446 418960bc8a1e120a 41f853316845c771
        4384b35512a1b25f 4e94008c5b2c38aa 4f26bea4b89e173d 4f78acb304826320 58439a537e12a635 5f139a4892ce1d9e 640a9cc165bd0ccf
        6e172c0cc7834796 721edf1c071ab58c 749daccd49e8ff83 799682e3ebe69aca 7997a07e22bbab73 7b42c8b5b9d1c573 7e6595ad7f588e9f
        80174f8aae33caab 860898d75d073ebd 8ef0efca03049b80 8f65e5dbd070eac9 91d15e1cb2164b58 91e64be38e924303 935262e7bbdb3fb3
        98364e493d46403e 9c452d40de639a5e 9cfd6507a1093c72 a3c8a93fbab4c5da a8751b95e0008712 b0b5adcba8c68c6d b11defba38fb9554
        bc5c075ac9edf5d1 bdd42de1c9cb2cec c05cc3ad5a39edae c2653effbeec6e8c c64ca04a86861493 c998dea6bccc5a11 cc8da02c772e29d8
        d4b4ae65ca68cc2e d55bcaa726c3bb3f d5ac3fc193be61e9 d794c2d416bc2ab3 db06d2e3ad193fbc e1e15cad535d9f8e f014d570487ba434
        f7a1b562445b4ac9 fd8bf500616ff99b
    """),
    ("PSF-2.0", """
        10a0ee4a761b9dc7 1cb2a9f6d2a056cc 221abc7fecc1ba12 2ad993480199f942 2d180c3716c9e620 2e0b3d7d370a5122 363bdbdfd9bc2e45
        419a7d53e365d235 4fcf8290ce9d25f8 50b4691a134af22e 572f961cf57b526a 578ed203631cee4b 584d06afeb68b689 58921a51e1def7fa
        5909d80a11dc5b0e 6124193bb5c6dce3 65d028e7e0127995 6c7e24fdf30ebae7 6f787f23bd271fdf 820d288d3e2aebc5 964e7e03ec8458e2
        9c8bc8265d983175 9e0f46e62e3bb0bc ad3999e69da1f303 aef6081ceb130162 b030fa567adf89f7 b031f8b5b2547a98 b669a667c9dfc464
        b91ab09559b21066 bcaf5f8871c1a1ff bdb09226f7eb05d8 c924290dcb7d91e3 d3dc9e729f3b3cb4 d55c50033a62f2b9 db6c8e053e3675b5
        dd16a3711a3a605d dde279fd8bfbfb1a e43f70c47ebfee27 e9ea68b8f69b5d51 f23a927f1152719c f27a7289d67cb79c f4e1121c1427d46e
        f83ed6406d95e477 f8ce502a57bf5cec fde7edaf6b780013 ff3fc7a6fa5da7f5
    """),
)
