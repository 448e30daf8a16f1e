"""Names for all emoji, from the Unicode character database and the emoji grammar of UTS #51."""

import unicodedata
from functools import cache
from string import ascii_lowercase, digits

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmill.functions.emoji import EmojiNames, character_class

_SKIN_TONES = dict(
    zip("🏻🏼🏽🏾🏿", ("light", "medium-light", "medium", "medium-dark", "dark"))
)
_SELECTOR = "\N{VARIATION SELECTOR-16}"
_JOINER = "\N{ZERO WIDTH JOINER}"
_KEYCAP = "\N{COMBINING ENCLOSING KEYCAP}"
_BLACK_FLAG = "\N{WAVING BLACK FLAG}"
_END_OF_TAGS = "\N{CANCEL TAG}"

# Country flags are encoded as two regional indicators; subdivision flags use a sequence of tag characters.
_REGIONAL_INDICATORS = "".join(
    chr(0x1F1E6 + offset) for offset in range(len(ascii_lowercase))
)
_TAG_CHARACTERS = "".join(chr(0xE0000 + ord(char)) for char in ascii_lowercase + digits)
_FLAG_PATTERN = f"{character_class(_REGIONAL_INDICATORS)}{{2}}|{_BLACK_FLAG}{character_class(_TAG_CHARACTERS)}++{_END_OF_TAGS}"
_KEYCAP_PATTERN = f"[0-9#*]{_SELECTOR}?{_KEYCAP}"


@cache
def _get_codepoint_names() -> dict[str, str]:
    characters = regex.findall(
        r"(?!\p{Regional_Indicator})\p{Emoji}", "".join(map(chr, range(0x80, 0x20000)))
    )
    names = {
        char: unicodedata.name(char, f"emoji {ord(char):x}").lower().replace(" ", "_")
        for char in characters
    }
    return names | {
        modifier: f"{tone}_skin_tone" for modifier, tone in _SKIN_TONES.items()
    }


class UnicodeEmoji(EmojiNames):
    """Emoji names derived from Unicode data, with no input table required.

    A single character maps to its Unicode name, such as ``thumbs_up_sign``, with or without a variation selector.
    A sequence is treated as one emoji with a generated name: ``flag_de``, ``keycap_7``, or its component names,
    as in ``woman+dark_skin_tone+rocket``. This also covers sequences added in later Unicode versions.
    """

    def __init__(self) -> None:
        super().__init__(_get_codepoint_names())
        element_pattern = f"{character_class(self._names)}{_SELECTOR}?+{character_class(_SKIN_TONES)}?+"
        non_emoji_pattern = r"[^0-9#*©®\x{203c}-\x{3299}\x{1f000}-\x{1ffff}]++"
        self._pattern = f"(?s){non_emoji_pattern}|{_KEYCAP_PATTERN}|{_FLAG_PATTERN}|{element_pattern}(?:{_JOINER}{element_pattern})*+|."

    def name(self, emoji: Column) -> Column:
        """Return the name of an emoji, or null for non-emoji text."""
        flag_chars = _REGIONAL_INDICATORS + _TAG_CHARACTERS + _BLACK_FLAG + _END_OF_TAGS
        region_code = F.translate(emoji, flag_chars, 2 * ascii_lowercase + digits)
        first_char = F.left(emoji, F.lit(1))
        components = F.regexp_extract_all(emoji, F.lit(f"[^{_SELECTOR}{_JOINER}]"), 0)
        return (
            F.when(
                emoji.rlike(f"^{_KEYCAP_PATTERN}"),
                F.concat(F.lit("keycap_"), first_char),
            )
            .when(
                emoji.rlike(f"^(?:{_FLAG_PATTERN})"),
                F.concat(F.lit("flag_"), region_code),
            )
            .when(
                self._lookup(first_char).isNotNull(),
                F.array_join(F.transform(components, self._lookup), "+"),
            )
        )
