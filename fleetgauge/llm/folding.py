"""Text normalization for matching that ignores case, accents, punctuation and obfuscation."""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from fleetgauge.llm.words import lengths_to_offsets

NORMALIZE_CHUNK_BYTES = 2**20
SPACE, BREAK = ord(" "), ord("\n")

# Cyrillic, Greek and small-capital homoglyphs of each Latin letter.
_HOMOGLYPHS = {
    "a": "аαɑᴀ",
    "b": "вьβʙ",
    "c": "сϲᴄ",
    "d": "ԁᴅ",
    "e": "еєεᴇ",
    "g": "ɡɢ",
    "h": "нһΗʜ",
    "i": "іιıɪ",
    "j": "јϳᴊ",
    "k": "кκᴋ",
    "l": "ӏłʟ",
    "m": "мΜᴍ",
    "n": "пηΝɴ",
    "o": "оοσøᴏ",
    "p": "рρᴘ",
    "r": "гʀ",
    "s": "ѕꜱ",
    "t": "тτᴛ",
    "u": "υμᴜ",
    "v": "ѵνᴠ",
    "w": "ԝωᴡ",
    "x": "хχ",
    "y": "уγΥʏ",
    "z": "Ζᴢ",
}

# Leetspeak digits and symbols, mapped to the letters they replace.
_LEET_SUBSTITUTIONS = dict(zip("0134578$@!", "oieastbsai"))

_TABLE_SIZE = 0x20000


@cache
def letter_table() -> np.ndarray:
    """Build a lookup table from each code point to its normalized letter or digit.

    Invisible characters map to 0, and all remaining characters map to a space.
    """
    glyph_to_latin = {
        glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
    }

    def normalize_char(character: str) -> str:
        category = unicodedata.category(character)
        if category in ("Cf", "Mn", "Me"):
            return "\0"
        decomposed = unicodedata.normalize("NFKD", character)
        base_chars = [char for char in decomposed if not unicodedata.combining(char)]
        base = base_chars[0] if len(base_chars) == 1 else character
        if not base.isalnum() and category != "Mc":
            return " "
        lower = base.lower()[0]
        return glyph_to_latin.get(base, glyph_to_latin.get(lower, lower))

    return np.array(
        [ord(normalize_char(chr(code_point))) for code_point in range(_TABLE_SIZE)],
        np.uint32,
    )


def normalize_code_points(
    texts: list[str], table: np.ndarray, decode_leet: bool = False
) -> np.ndarray:
    """Return the normalized code points of all texts, each space-padded and ending in ``BREAK``.

    With ``decode_leet``, digits adjacent to a letter are decoded as letters, as are ``$`` before a
    letter and ``@`` or ``!`` between two letters. Numbers, prices and exclamations are not decoded.
    """
    joined = "".join(f" {text} \n" for text in texts)
    raw_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    code_points = table.take(raw_points, mode="clip")
    code_points[lengths_to_offsets([len(text) + 3 for text in texts])[1:] - 1] = BREAK
    if not code_points.all():
        raw_points = raw_points[code_points > 0]
        code_points = code_points[code_points > 0]
    if decode_leet:
        _decode_leetspeak(raw_points, code_points)
    return code_points


def normalize_texts(texts: pa.Array | list[str], table: np.ndarray) -> list[str]:
    """Normalize each text and decode leetspeak, leaving one space before and after each word."""
    code_points = normalize_code_points(
        texts if isinstance(texts, list) else texts.to_pylist(), table, True
    )
    is_space = code_points == SPACE
    collapsed = code_points[~(is_space & np.roll(is_space, 1))]
    return collapsed.astype("<u4").tobytes().decode("utf-32-le").split("\n")[:-1]


def _decode_leetspeak(raw_points: np.ndarray, code_points: np.ndarray) -> None:
    leet_table = np.zeros(128, np.uint8)
    leet_table[list(map(ord, _LEET_SUBSTITUTIONS))] = list(
        map(ord, _LEET_SUBSTITUTIONS.values())
    )
    leet_idx = np.flatnonzero(leet_table.take(raw_points, mode="clip"))
    is_run_start = np.diff(leet_idx, prepend=-2) > 1
    is_run_end = np.diff(leet_idx, append=len(code_points) + 1) > 1
    run_idx = np.cumsum(is_run_start) - 1
    after_letter = (code_points[leet_idx[is_run_start] - 1] > ord("9"))[run_idx]
    before_letter = (code_points[leet_idx[is_run_end] + 1] > ord("9"))[run_idx]
    is_digit = code_points[leet_idx] != SPACE
    is_dollar = raw_points[leet_idx] == ord("$")
    is_leet_symbol = before_letter & (after_letter | is_dollar)
    decode_idx = leet_idx[
        np.where(is_digit, after_letter | before_letter, is_leet_symbol)
    ]
    code_points[decode_idx] = leet_table[raw_points[decode_idx]]
