"""Order MinHash fingerprints, sensitive to edits and reordering, in pure Spark SQL.

See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance",
Bioinformatics, 2019.

Each k-mer is tagged with its occurrence number, so repeated k-mers are distinct items. Each
signature slot takes the first few items of a random permutation, sorts them by position in the
text, and hashes the resulting tuple. Two texts match in a slot only if they contain those items
in the same order. The permutations are rotations of a single hash ring, so a text is sorted once
for all slots, and even the shortest text fills every slot.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cartwright.functions.arrays import bind_once, count_below
from cartwright.functions.columns import ColumnOrName
from cartwright.llm.corpus import text_or_empty, select_texts

# A word and its trailing whitespace. Longer runs, as in scripts without spaces, are split.
WORD_TOKEN_PATTERN = r"\S{1,12}\s*|\s+"
CHARACTER_TOKEN_PATTERN = r"(?s)."

# Each item is packed into a long: a hash in the high 32 bits, its text position in the low 32.
_LOW_32_MASK = 2**32 - 1
_HIGH_32_MASK = ~_LOW_32_MASK


def order_minhash(
    text: ColumnOrName,
    k: int = 2,
    tuple_size: int = 2,
    n_slots: int = 64,
    token: str = WORD_TOKEN_PATTERN,
) -> Column:
    """Compute a text's signature: ``n_slots`` 32-bit hashes of ``tuple_size`` k-mers each.

    A k-mer is ``k`` consecutive matches of the ``token`` regex. A shorter text, including a null
    or empty one, counts as one k-mer. A text with too few k-mers for a tuple uses all of them.
    Hash ties are broken by position in the text.
    """
    ring_points = lit(
        [(slot * 2**32 // n_slots - 2**31) << 32 for slot in range(n_slots)]
    )

    def build_signature(kmers: Column, ring: Column) -> Column:
        def hash_slot(start: Column, slot: Column) -> Column:
            indices = sequence(start, start + least(size(ring), lit(tuple_size)) - 1)
            positions = transform(
                indices, lambda i: _unpack_position(get(ring, i % size(ring)))
            )
            return F.hash(
                slot, transform(sort_array(positions), lambda i: get(kmers, i))
            )

        return transform(
            transform(ring_points, lambda point: count_below(ring, point)), hash_slot
        )

    tokens = regexp_extract_all(text_or_empty(text), lit(token), 0)
    return bind_once(
        bind_once(tokens, lambda bound_tokens: _kmer_hashes(bound_tokens, k)),
        lambda kmers: bind_once(
            _build_hash_ring(kmers), lambda ring: build_signature(kmers, ring)
        ),
    )


def signature_similarity(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the fraction of matching slots: 1 for identical texts, near 0 for unrelated ones."""
    return size(
        F.filter(zip_with(a, b, lambda x, y: x == y), lambda is_match: is_match)
    ) / size(a)


def signature_to_hex(signature: ColumnOrName) -> Column:
    """Format a signature as a hex string with eight digits per slot."""

    def slot_to_hex(slot: Column) -> Column:
        return lpad(F.hex(slot.bitwiseAND(_LOW_32_MASK)), 8, "0")

    return lower(array_join(transform(signature, slot_to_hex), ""))


def compute_signatures(docs: DataFrame, **minhash_kwargs) -> DataFrame:
    """Return each row's ``doc_id`` and ``signature``, without shuffling or deduplicating."""
    return select_texts(docs).select(
        "doc_id", order_minhash("text", **minhash_kwargs).alias("signature")
    )


def _pack_hash_and_position(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(_HIGH_32_MASK).bitwiseOR(place)


def _unpack_position(item: Column) -> Column:
    return item.bitwiseAND(_LOW_32_MASK).cast("int")


def _kmer_hashes(tokens: Column, k: int) -> Column:
    starts = sequence(lit(0), greatest(size(tokens) - k, lit(0)))
    return transform(
        starts, lambda i: xxhash64(*(get(tokens, i + j) for j in range(k)))
    )


def _build_hash_ring(kmers: Column) -> Column:
    """Return the packed items sorted by the hash of (k-mer, occurrence number)."""

    def hash_occurrences(sorted_items: Column) -> Column:
        def rehash_item(item: Column, i: Column) -> Column:
            kmer = item.bitwiseAND(_HIGH_32_MASK)
            is_repeat = get(sorted_items, i - 1) >= kmer
            occurrence = when(is_repeat, i - count_below(sorted_items, kmer)).otherwise(
                0
            )
            return _pack_hash_and_position(
                xxhash64(kmer, occurrence), item.bitwiseAND(_LOW_32_MASK)
            )

        return transform(sorted_items, rehash_item)

    return sort_array(
        bind_once(
            sort_array(transform(kmers, _pack_hash_and_position)), hash_occurrences
        )
    )
