"""SQL expressions for integer bitsets stored as 64-bit words.

Ids and offsets are usually dense, so aggregating them by word on the map side reduces shuffle and storage
size by up to 64x, and duplicates take no extra space. Membership is exact.
"""


def word_index(value: str) -> str:
    """Return the index of the word that contains ``value``."""
    return f"shiftright({value}, 6)"


def bit_mask(value: str) -> str:
    """Return a mask with only the bit for ``value`` set. Aggregate masks with ``bit_or``."""
    return f"shiftleft(1L, int({value} & 63))"


def has_bit(bits: str, value: str) -> str:
    """Test whether the bit for ``value`` is set. ``bits`` must be the word at ``word_index(value)``."""
    return f"(bit_get({bits}, int({value} & 63)) = 1)"


def decode_members(word_idx: str, bits: str) -> str:
    """Decode a word into an array of the integers it contains."""
    start = f"shiftleft({word_idx}, 6)"
    return (
        f"filter(sequence({start}, {start} + 63), member -> {has_bit(bits, 'member')})"
    )


def max_member(word_idx: str, bits: str) -> str:
    """Return the largest integer in a non-empty word."""
    return f"(shiftleft({word_idx}, 6) + (length(bin({bits})) - 1))"
