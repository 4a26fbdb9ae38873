"""Informal vocabulary missing from most sentiment lexicons. Valences are hand-assigned on the usual -4 to 4 scale."""

# Phrases whose sentiment differs from that of their individual words.
IDIOMS = {
    "bad ass": 1.5,
    "beating heart": 3.0,
    "broken heart": -3.0,
    "bus stop": 0.0,
    "cut the mustard": 2.0,
    "hand to mouth": -2.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "to die for": 3.0,
    "yeah right": -2.0,
}

# Multi-word modifiers. Mapping a phrase to None only prevents its words from affecting the score individually.
MODIFYING_PHRASES = {
    "just enough": "dampener",
    "kind of": "dampener",
    "sort of": "dampener",
    "without doubt": None,
    "without a doubt": None,
}

# Common emoticons (lowercased) and emoji, grouped by valence.
_SYMBOLS_BY_VALENCE = {
    3.0: "😍 🥰 🤩 ❤ ♥ 💕 💖 💗 💓 💞 💘 💙 💚 💛 💜 🧡 🥳",
    2.5: ":d :-d =d xd x-d :)) :-)) \\o/ 😀 😃 😄 😁 😆 😂 🤣 😘 😻 🎉 🎊 🙌 🏆 💯",
    2.0: ":) :-) =) :] :-] =] (: (-: :') :* :-* ^^ ^_^ <3 😊 ☺ 😇 🤗 😋 😎 👍 👏 👌 🌟 ⭐ ✨ 💪",
    1.0: ";) ;-) ;d :p :-p =p ;p ;-p 8-) :3 🙂 😉 😌 😛 😜 😝 😅 🙏 ✌ ✅ 🌈 ☀ 🌹 🔥",
    -1.5: ":/ :-/ =/ :\\ :-\\ :s :-s :| :-| -_- 😕 😐 😑 😒 🙄 😬 😴 🥱 ❌",
    -2.0: ":( :-( =( :[ :-[ ): )-: ;( 🙁 ☹ 😞 😔 😟 😣 😖 😓 😥 😨 😰 😩 😫 😤 👎 💩",
    -2.5: ":'( :(( >:( >:-( t_t 😢 😭 😿 😱 😠 🤢",
    -3.0: "</3 😡 🤬 👿 🤮 💔 🖕",
}
SYMBOLS = {
    symbol: valence
    for valence, symbols in _SYMBOLS_BY_VALENCE.items()
    for symbol in symbols.split()
}
