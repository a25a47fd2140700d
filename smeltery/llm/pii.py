"""Pseudonymize PII with keyed, format-preserving surrogates, using only Spark built-in functions.

Each mention is normalized to a canonical identity, so differently formatted mentions of an entity get the same
surrogate across the corpus. Surrogates are generated with a keyed hash and regenerated if they collide with each other
or with any real entity. Each surrogate is then formatted to match the case and separators of the mention it replaces.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable, Iterable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm import entities
from smeltery.llm.corpus import stored, row_as_struct
from smeltery.operators.columns import with_columns_evaluated_once
from smeltery.operators.joins import lookup, union_by_name

# After this many collisions, the format's value space is considered exhausted and each retry adds two characters.
MAX_FORMAT_PRESERVING_ATTEMPTS = 8
MAX_BROADCAST_BYTES = 16 << 20

_GROUPED_NUMBER_KINDS = ["card", "iban", "phone", "ssn"]
_SEPARATOR_PATTERN = "[ ().-]"
_ANY_ENTITY_PATTERN = "|".join(fmt.within_text for fmt in entities.ENTITY_FORMATS)
_ROW_KEY_COLUMNS = ["id_hash", "text_hash"]


def replace_personal_data(
    docs: DataFrame, key: str, count_column: str | None = None
) -> DataFrame:
    """Replace PII in `text` with surrogates, preserving all rows and columns. `count_column` gets the replacement count.

    Replaces emails, phone, card, social security and bank account numbers, IP addresses, credentials and names.
    Surrogates preserve length, case, separators, script, name gender and checksum validity. Distinct entities get
    distinct surrogates that never match a real entity in the corpus, except that given names are permuted among
    themselves. Keep `key` secret: anyone who has it can test guesses against the output.

    Null and empty texts are unchanged. Rows with null or duplicate ids are processed normally, and
    `count_column` overwrites any existing column with the same name.
    """
    df = docs.select(row_as_struct(), *_row_key())
    mentions = stored(find_mentions(docs))
    replacements = stored(
        _build_row_replacements(
            lookup(mentions, assign_surrogates(mentions, key), ["kind", "identity"]),
            key,
        )
    )
    size_estimate = replacements.agg(
        F.sum(
            F.octet_length(F.concat_ws("", "names", "surrogates"))
            + 16 * F.size("surrogates")
            + 64
        )
    )
    df = df.join(
        (
            F.broadcast(replacements)
            if (size_estimate.first()[0] or 0) <= MAX_BROADCAST_BYTES
            else replacements
        ),
        _ROW_KEY_COLUMNS,
        "left",
    )

    segments = F.split("row.text", _build_mention_pattern(F.col("names")))
    rewritten = F.array_join(
        F.zip_with(
            segments,
            "surrogates",
            lambda segment, surrogate: F.concat_ws("", segment, surrogate),
        ),
        "",
    )
    row = F.col("row").withField(
        "text", F.when(F.col("names").isNull(), F.col("row.text")).otherwise(rewritten)
    )
    if count_column:
        row = row.withField(
            count_column, F.coalesce(F.array_size("surrogates"), F.lit(0))
        )
    return df.select(row.alias("row")).select("row.*")


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per PII mention with its `position` in the text, `kind`, `lead`, `core`, `tail` and `identity`."""
    with_matches = with_columns_evaluated_once(
        docs.select(*_row_key(), "text"),
        found=F.regexp_extract_all("text", _build_mention_pattern(F.lit("")), 0),
    )
    full_names = F.filter(
        "found",
        lambda mention: mention.rlike(entities.ENTITY_FORMATS[-1].in_three_groups),
    )
    name_parts = F.array_except(
        F.split(F.array_join(full_names, " "), r"\.? "), F.lit(["", *entities.TITLES])
    )
    with_names = with_columns_evaluated_once(
        with_matches.where(F.size("found") > 0),
        names=F.array_join(F.array_prepend(name_parts, ""), "|"),
    )
    second_pass_matches = F.regexp_extract_all(
        "text", _build_mention_pattern(F.col("names")), 0
    )
    all_matches = F.when(F.col("names") == "", F.col("found")).otherwise(
        second_pass_matches
    )
    mentions = with_names.select(
        *_ROW_KEY_COLUMNS,
        "names",
        F.posexplode(all_matches).alias("position", "mention"),
    )

    def parse_mention(fmt: entities.EntityFormat) -> Column:
        groups = enumerate(("lead", "core", "tail"), 1)
        fields = (
            F.regexp_extract("mention", fmt.in_three_groups, index).alias(name)
            for index, name in groups
        )
        return F.struct(F.lit(fmt.kind).alias("kind"), *fields)

    cases = (
        (F.col("mention").rlike(fmt.in_three_groups), parse_mention(fmt))
        for fmt in entities.ENTITY_FORMATS
    )
    parsed = mentions.select(
        "*",
        F.inline(
            F.array(_case_when(cases, parse_mention(entities.STANDALONE_NAME_FORMAT)))
        ),
    ).drop("mention")
    identity = (
        F.when(
            F.col("kind").isin(_GROUPED_NUMBER_KINDS),
            F.regexp_replace("core", _SEPARATOR_PATTERN, ""),
        )
        .when(F.col("kind") == "secret", F.col("core"))
        .otherwise(F.lower("core"))
    )
    country = F.when(F.col("kind") == "iban", F.col("lead"))
    return parsed.withColumn("identity", F.concat_ws("", country, identity))


def assign_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """Assign each (`kind`, `identity`) a lowercase `surrogate` that matches no other entity's surrogate or identity.

    On a collision, the smallest identity keeps the surrogate and the rest retry. Nearly all succeed on the first attempt.
    """
    pending = (
        mentions.where(F.col("identity") != "").select("kind", "identity").distinct()
    )
    real_identities = pending.select(
        "kind", F.lower("identity").alias("surrogate")
    ).distinct()
    assigned = []
    is_first = (
        F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("identity"))
        == 1
    )
    for attempt in count():
        taken = union_by_name([real_identities, *assigned]).select(
            "kind", "surrogate", F.lit(True).alias("taken")
        )
        candidates = with_columns_evaluated_once(
            pending, surrogate=_generate_surrogate(key, attempt)
        ).join(taken, ["kind", "surrogate"], "left")
        candidates = stored(
            candidates.withColumn("free", F.col("taken").isNull() & is_first)
        )
        assigned.append(
            candidates.where("free").select("kind", "identity", "surrogate")
        )
        pending = candidates.where(~F.col("free")).select("kind", "identity")
        if pending.isEmpty():
            return union_by_name(assigned)


def _row_key() -> list[Column]:
    """Return join key columns that identify a row even if its id is null or duplicated."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _build_mention_pattern(names: Column) -> Column:
    return F.concat(
        F.lit(f"{entities.BEFORE}(?:{_ANY_ENTITY_PATTERN}"),
        names,
        F.lit(f"){entities.AFTER}"),
    )


def _case_when(
    cases: Iterable[tuple[Column, Column | str]], otherwise: Column
) -> Column:
    expr = F
    for condition, value in cases:
        expr = expr.when(condition, value)
    return expr.otherwise(otherwise)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _map_characters(
    text: Column | str, func: Callable[[Column, Column], Column]
) -> Column:
    return F.array_join(F.transform(F.split(text, ""), func), "")


def _generate_surrogate(key: str, attempt: int) -> Column:
    """Generate a keyed pseudorandom value in the same format as `identity`."""
    kind, identity = F.col("kind"), F.col("identity")
    derived_key = hmac.new(
        key.encode(), f"draw {attempt}".encode(), hashlib.sha256
    ).hexdigest()

    def hash_to_range(limit: Column | int, index: Column) -> Column:
        digest = F.sha2(
            F.concat_ws(":", F.lit(derived_key), kind, index, identity), 384
        )
        return (F.conv(F.substring(digest, 1, 12), 16, 10).cast("long") % limit).cast(
            "int"
        )

    def randomize_character(character: Column, index: Column) -> Column:
        special_cases = [
            ((index == 0) & (kind == "card"), character),
            ((index == 0) & kind.isin("phone", "ssn"), "2345678"),
            ((index < 2) & (kind == "iban"), character),
            (
                kind.isin("secret", "ipv6")
                & character.rlike("[a-f]")
                & identity.rlike(r"^[\p{XDigit}:]+$"),
                "abcdef",
            ),
        ]
        default_cases = [
            (character.rlike(pattern), alphabet)
            for pattern, alphabet in entities.ALPHABETS.items()
        ]
        alphabet = _case_when(special_cases + default_cases, character)
        return _evaluate_once(
            alphabet,
            lambda chars: F.substring(
                chars, hash_to_range(F.length(chars), index) + 1, 1
            ),
        )

    def randomize_octet(digits: Column, index: Column) -> Column:
        min_value, range_size = (
            F.get(F.lit(by_length), F.length(digits) - 1)
            for by_length in ([1, 10, 100], [9, 90, 124])
        )
        return min_value + hash_to_range(range_size, index)

    padding = F.repeat(
        F.when(kind == "name", "ta").otherwise("00"),
        max(attempt + 1 - MAX_FORMAT_PRESERVING_ATTEMPTS, 0),
    )
    template = F.lower(
        F.when(kind == "email", F.concat(padding, identity)).otherwise(
            F.concat(identity, padding)
        )
    )
    randomized = _map_characters(template, randomize_character)
    # If an IPv4 address keeps colliding, stop preserving its octet lengths before falling back to padding.
    octets = F.split(
        (
            identity
            if attempt < MAX_FORMAT_PRESERVING_ATTEMPTS // 2
            else F.lit("100.100.100.100")
        ),
        r"\.",
    )
    return (
        F.when(
            (kind == "ipv4") & F.lit(attempt < MAX_FORMAT_PRESERVING_ATTEMPTS),
            F.concat_ws(".", F.transform(octets, randomize_octet)),
        )
        .when(kind == "card", _evaluate_once(randomized, _with_luhn_digit))
        .when(kind == "iban", _evaluate_once(randomized, _with_iban_digits))
        .otherwise(randomized)
    )


def _with_luhn_digit(number: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    payload = F.left(number, F.length(number) - 1)
    total = F.aggregate(
        F.transform(F.split(F.reverse(payload), ""), apply_luhn_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_digits(account: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    country = F.substring(account, 1, 2)
    bban = F.substr(account, F.lit(5))
    remainder = F.aggregate(
        F.split(F.concat(bban, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), bban)


def _build_given_name_mapping(key: str) -> Column:
    """Map each given name to the next one of the same gender and script, in a cyclic order determined by `key`."""
    pairs = []
    for names in entities.GIVEN_NAMES.values():
        permuted = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        pairs += zip(permuted, permuted[1:] + permuted[:1])
    return F.str_to_map(F.lit(",".join(map(":".join, pairs))))


def _build_row_replacements(mentions: DataFrame, key: str) -> DataFrame:
    """Collect the ordered `surrogates` for each row with mentions, formatting each to match its original mention."""
    core = F.col("core")
    given_name_map = _build_given_name_mapping(key)
    surrogate = F.substr("surrogate", F.when(F.col("kind") == "iban", 3).otherwise(1))

    def restore_separators(character: Column, index: Column) -> Column:
        offset = F.length(F.regexp_replace(F.left(core, index), _SEPARATOR_PATTERN, ""))
        length = F.when(index + 1 == F.length(core), F.length(surrogate)).otherwise(1)
        return F.when(character.rlike(_SEPARATOR_PATTERN), character).otherwise(
            F.substring(surrogate, offset + 1, length)
        )

    def restore_case(character: Column, index: Column) -> Column:
        return F.when(
            F.substring(core, index + 1, 1).rlike(r"\p{Lu}"), F.upper(character)
        ).otherwise(character)

    with_separators = F.when(
        F.col("kind").isin(_GROUPED_NUMBER_KINDS),
        _map_characters(core, restore_separators),
    ).otherwise(surrogate)
    lead = F.transform(
        F.split("lead", " "),
        lambda word: F.coalesce(F.try_element_at(given_name_map, word), word),
    )
    formatted = F.concat_ws(
        "",
        F.array_join(lead, " "),
        _map_characters(with_separators, restore_case),
        "tail",
    ).alias("written")
    sorted_surrogates = F.sort_array(F.collect_set(F.struct("position", formatted)))[
        "written"
    ]
    return mentions.groupBy(*_ROW_KEY_COLUMNS, "names").agg(
        sorted_surrogates.alias("surrogates")
    )
