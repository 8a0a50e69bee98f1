"""Pseudonymise PII and credentials with synthetic values of the same type, using only Spark SQL.

Each surrogate is derived from an HMAC of the normalised entity, so it cannot be traced or reproduced
without the key. Surrogates preserve format: digits stay digits, letters keep their script, case and
vowel/consonant class, check digits are valid, given names and surname endings keep their gender, and
dates keep their year.

All mentions of an entity map to the same surrogate across the corpus. A candidate is rejected if it
collides with a real entity in the corpus or with another surrogate, so distinct entities stay distinct.
"""

import hashlib
import hmac
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickflow.llm import entities
from wickflow.llm.columns import document_key, unique_column_name
from wickflow.llm.grouping import salted_join, join_document_results
from wickflow.operators.relational import with_columns_no_inline
from wickflow.workspace import Scratch

_CANDIDATES_PER_ROUND = 4
_FORMAT_PRESERVING_ROUNDS = 3

# Classes of interchangeable characters: digits, then vowels and consonants by script.
_LOWER_ALPHABETS = "aeiou bcdfghjklmnpqrstvwxyz аеиоуыэюя бвгджзклмнпрстфхцчш αεηιουω βγδζθκλμνξπρστφχψ".split()
_ALPHABETS = (
    "0123456789",
    *_LOWER_ALPHABETS,
    *(letters.upper() for letters in _LOWER_ALPHABETS),
)
# Per-script replacements for letters outside the classes above.
_OTHER_LETTERS = {"Latin": "áàäéèêíóöúü", "Cyrillic": "ёйщь", "Greek": "άέήίόύώ"}


def replace_entities(
    docs: DataFrame,
    key: bytes,
    report: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    given_names: entities.NameLists = entities.GIVEN_NAMES,
) -> DataFrame:
    """Replace the entities in each text with surrogates, optionally listing their kinds in order in column ``report``.

    Detects street, e-mail, IP and MAC addresses, phone, card, bank account and US social security
    numbers, dates of birth, passwords, tokens and keys, and names that follow a title or start with one
    of the ``given_names``. Given names are listed by script and gender, and each is replaced from its own
    list. Once a name is detected in a text, standalone occurrences of its words are replaced too.

    Null texts and texts without entities are unchanged. Identical texts produce identical results. The
    query plan contains values derived from ``key``, so treat event logs as being as sensitive as the key.
    """
    temp_cols = [
        unique_column_name(docs, name)
        for name in ("_document", "_names", "_fills", "_kinds")
    ]
    document_col, names_col, replacements_col, kinds_col = temp_cols
    with Scratch() as scratch:
        texts = docs.select(document_key(doc_id, text), text).toDF("document", "text")
        mentions = _extract_mentions(texts, given_names, scratch)
        entity_key = F.concat_ws(":", "kind", "identity").alias("entity")
        surrogates = build_surrogate_table(mentions, key, given_names, scratch).select(
            entity_key, "size", "surrogate"
        )
        joined = salted_join(
            mentions.select("*", entity_key), surrogates, "entity", spread_by="document"
        )
        formatted = entities.format_like(
            F.col("kind"), F.col("core"), F.col("surrogate")
        )
        sorted_edits = F.sort_array(
            F.collect_list(
                F.struct(
                    "place", "kind", F.concat("head", formatted, "tail").alias("fill")
                )
            )
        )
        edits = joined.groupBy("document").agg(
            F.max("names"), sorted_edits["fill"], sorted_edits["kind"]
        )
        edits = scratch.keep(
            scratch.table(
                edits.toDF(document_col, names_col, replacements_col, kinds_col),
                "surrogates",
            )
        )

    result = join_document_results(
        docs.withColumn(document_col, document_key(doc_id, text)),
        edits,
        document_col,
        "left",
    )
    segments = F.split(F.col(text), entities.mention_pattern(F.col(names_col)))
    rewritten = F.array_join(
        F.zip_with(
            segments,
            replacements_col,
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
        "",
    )
    result = result.withColumn(
        text, F.when(F.col(replacements_col).isNull(), F.col(text)).otherwise(rewritten)
    )
    if report:
        result = result.withColumn(report, F.coalesce(kinds_col, F.array()))
    return result.drop(*temp_cols)


def build_surrogate_table(
    mentions: DataFrame, key: bytes, given_names: entities.NameLists, scratch: Scratch
) -> DataFrame:
    """Return a unique ``surrogate`` and the row count for each distinct ``kind`` and ``identity`` in ``mentions``.

    A large corpus contains every given name and date, so these are rotated within their list or year,
    which is collision-free. Other entities retry until they get an unused candidate, with conflicts going
    to the smallest identity. If a format has so few values that twelve candidates fail, later ones get longer.
    """
    entity_counts = scratch.table(
        mentions.groupBy("kind", "identity").agg(F.count("*").alias("size")), "entities"
    )
    is_given_name = F.col("kind") == "given_name"
    is_date = F.col("kind") == "birth_date"
    rotated = F.when(
        is_given_name, _name_rotation_map(key, given_names)[F.col("identity")]
    ).otherwise(_rotate_date(key))
    assigned = entity_counts.where(is_given_name | is_date).withColumn(
        "surrogate", rotated
    )
    pending = entity_counts.where(~is_given_name & ~is_date)
    for round_index in count():
        if pending.isEmpty():
            return assigned
        candidates = pending.withColumn(
            "draw", F.explode(F.sequence(F.lit(1), F.lit(_CANDIDATES_PER_ROUND)))
        )
        seed = _hmac(
            key, F.concat_ws(":", "kind", F.lit(round_index), "draw", "identity")
        )
        candidate = _generate_candidate(
            extra=max(0, round_index + 1 - _FORMAT_PRESERVING_ROUNDS)
        )
        candidates = with_columns_no_inline(
            with_columns_no_inline(candidates, {"seed": seed}), {"surrogate": candidate}
        )
        reserved = assigned.select("kind", "surrogate").union(
            entity_counts.select("kind", "identity")
        )
        available = candidates.join(reserved, ["kind", "surrogate"], "anti").groupBy(
            "kind", "surrogate"
        )
        accepted = available.agg(
            F.min(F.struct("identity", "draw", "size")).alias("best")
        ).select("kind", "surrogate", "best.*")
        accepted = accepted.groupBy("kind", "identity", "size").agg(
            F.min_by("surrogate", "draw").alias("surrogate")
        )
        accepted = scratch.table(accepted, "drawn")
        assigned = assigned.unionByName(accepted)
        pending = scratch.table(
            pending.join(accepted, ["kind", "identity"], "anti"), "pending"
        )


def _extract_mentions(
    texts: DataFrame, given_names: entities.NameLists, scratch: Scratch
) -> DataFrame:
    """Extract each document's mentions with their positions. Only the first mention stores the document's names."""
    with_names = with_columns_no_inline(
        texts, {"names": entities.extract_person_names(F.col("text"), given_names)}
    )
    matches = F.regexp_extract_all("text", entities.mention_pattern(F.col("names")), 0)
    mentions = with_names.select(
        "document", "names", F.posexplode(matches).alias("place", "mention")
    )
    mentions = mentions.withColumn(
        "names", F.when(F.col("place") == 0, F.col("names"))
    ).distinct()
    parsed = with_columns_no_inline(
        mentions, {"mention": entities.parse_mention(F.col("mention"), given_names)}
    )
    parsed = parsed.select("document", "names", "place", "mention.*")
    return scratch.table(
        parsed.withColumn(
            "identity", entities.normalize_entity(F.col("kind"), F.col("core"))
        ),
        "mentions",
    )


def _hmac(key: bytes, message: Column) -> Column:
    """Compute the hex-encoded HMAC-SHA-256 of ``message`` (RFC 2104)."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def _name_rotation_map(key: bytes, given_names: entities.NameLists) -> Column:
    """Map each given name to the next one of the same script and gender, in a cyclic order derived from ``key``."""
    successors = {}
    for names in given_names.values():
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        successors.update(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return F.map_from_arrays(F.lit(list(successors)), F.lit(list(successors.values())))


def _rotate_date(key: bytes) -> Column:
    """Shift the date in ``identity`` to another day of the same year, by a per-year offset derived from ``key``."""
    date = F.col("identity").try_cast("date")
    year_start = F.trunc(date, "year")
    days_in_year = F.datediff(F.add_months(year_start, 12), year_start)
    shift = (
        F.pmod(F.xxhash64(_hmac(key, year_start.cast("string"))), days_in_year - 1) + 1
    )
    return F.date_add(
        year_start,
        F.pmod(F.datediff(date, year_start) + shift, days_in_year).cast("int"),
    ).cast("string")


def _generate_candidate(extra: int) -> Column:
    """Generate a candidate from ``seed`` in the format of ``identity``, with ``extra`` additional characters."""
    kind, original = F.col("kind"), F.col("identity")
    suffix = F.when(kind.isin("surname", "street"), ("an" * extra)[:extra]).otherwise(
        "0" * extra
    )
    padded = F.when(kind == "email", F.concat(F.lit("x" * extra), original)).otherwise(
        F.concat(original, suffix)
    )
    is_hex = (kind == "hex_address") | (kind == "secret") & original.rlike(
        "^[0-9a-f]+$"
    )
    randomized = F.when(
        is_hex, _randomize_characters(padded, ("0123456789", "abcdef"))
    ).otherwise(_randomize_characters(padded, _ALPHABETS))
    return (
        F.when(kind == "ipv4", _surrogate_ipv4(original, extra))
        .when(
            kind == "card",
            _with_luhn_digit(
                F.concat(F.left(original, F.lit(1)), F.substr(randomized, F.lit(3)))
            ),
        )
        .when(
            kind == "iban",
            _with_iban_check_digits(
                F.left(original, F.lit(2)), F.substr(randomized, F.lit(5))
            ),
        )
        .when(
            kind.isin("phone", "national_id", "street"),
            F.overlay(
                randomized, _seeded_random_int(F.lit(-1), 2, 8).cast("string"), 1
            ),
        )
        .otherwise(randomized)
    )


def _seeded_random_int(
    position: Column, min_value: Column | int, max_value: Column | int
) -> Column:
    return (
        F.pmod(F.xxhash64("seed", position), max_value - min_value + 1) + min_value
    ).cast("int")


def _randomize_characters(value: Column, alphabets: tuple[str, ...]) -> Column:
    """Replace each character of ``value`` with a random one from its alphabet, preserving punctuation."""

    def randomize_char(char: Column, position: Column) -> Column:
        choices = reduce(
            lambda acc, letters: acc.when(F.lit(letters).contains(char), letters),
            alphabets,
            F,
        )
        for script, letters in _OTHER_LETTERS.items():
            choices = choices.when(char.rlike(rf"\p{{Is{script}}}"), letters)
        choices = choices.when(
            char.rlike(r"[\p{L}\p{N}]"), _LOWER_ALPHABETS[1]
        ).otherwise(char)
        return F.substring(
            choices, _seeded_random_int(position, 1, F.length(choices)), 1
        )

    return F.array_join(
        F.transform(F.regexp_extract_all(value, F.lit("(?s)."), 0), randomize_char), ""
    )


def _surrogate_ipv4(original: Column, extra: int) -> Column:
    """Generate an IPv4 address with the same octet widths. With ``extra``, widths may vary and octets may exceed 255."""

    def randomize_octet(octet: Column, position: Column) -> Column:
        if extra:
            return _seeded_random_int(position, 1, 254 * extra)
        width = F.length(octet)
        return _seeded_random_int(
            position,
            F.element_at(F.lit([1, 10, 100]), width),
            F.element_at(F.lit([9, 99, 223]), width),
        )

    return F.array_join(
        F.transform(F.split(original, r"\."), randomize_octet).cast("array<string>"),
        ".",
    )


def _with_luhn_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(digits, F.pmod(-total, 10).cast("string"))


def _with_iban_check_digits(country: Column, account: Column) -> Column:
    values = F.transform(
        F.split(F.concat(account, country, F.lit("00")), ""),
        lambda char: F.conv(char, 36, 10),
    )
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, value: F.concat(acc.cast("string"), value).cast("int") % 97,
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
