"""Pseudonymize personal data (PII) with realistic surrogates, using only built-in Spark functions.

Surrogates are generated from a keyed hash. They preserve the entity type, script and format of the
original, and the gender of a name. Across the corpus, each entity maps to one surrogate regardless
of spelling, surrogates are unique, and no surrogate equals a real entity in the corpus. Given names
are exempt from the last rule: they are permuted among known names of the same script and gender.
"""

import hashlib
import json
from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count_if,
    explode,
    format_string,
    from_json,
    isnull,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    repeat,
    right,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from curbledger import storage
from curbledger.llm.entities import REGEX_ENTITY_TYPES, SURNAME, EntityType, match_case
from curbledger.llm.names import GIVEN_NAMES, TITLES
from curbledger.llm.spans import split_with_matches, let, named_struct, prefix_scan
from curbledger.operators.joins import join_by_key
from curbledger.storage import (
    materialize,
    materialize_with_metrics,
    new_scratch_table_path,
    temporary_tables,
)

GivenNames = Mapping[tuple[str, str], str]

GIVEN_NAME = "given_name"

# A surrogate grows by one character after this many failed attempts. This guarantees termination
# when a format runs out of unused values, as two-letter surnames can.
_ATTEMPTS_PER_LENGTH = 16

_ENTITY_KEY = ["kind", "identity"]
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_WORD_START = r"(?<![\p{L}\d])"
_TWO_CAPITALIZED_WORDS = r"(?=\p{Lu}\S{0,32}+ \p{Lu})"


def replace_personal_data(
    docs: DataFrame, key: str | None = None, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Pseudonymize each full ``text`` and add ``replaced``: each surrogate's kind, start and end.

    Detects e-mail and IP addresses, IBANs, card, social security and phone numbers, and names that
    begin with a title or a known given name. Other occurrences of a name's words in the same text
    are also replaced. Offsets are zero-based, end-exclusive code point positions in the new text.

    With the same secret ``key``, an entity gets the same surrogate in every corpus unless there
    is a collision. If no key is given, one is derived from all entities in this corpus.

    Null and empty texts are unchanged. Every row is processed, and duplicates get identical output.
    Other columns pass through, but an existing ``replaced`` column is overwritten. Empty input
    gives empty output. Only the result remains on shared storage, with no original personal data.
    """
    spark = docs.sparkSession
    output_path = new_scratch_table_path(docs.sparkSession)
    text = col("text").cast("string")
    doc = (
        struct("*")
        .withField("text", text)
        .withField("replaced", array().cast(_SPANS_SCHEMA))
    )
    df = docs.select(doc.alias("doc"), _pieces(text, given_names).alias("pieces"))
    with temporary_tables(spark):
        pii_rows = _split_off_clean_rows(df, f"{output_path}/clean")
        joined = pii_rows.join(_build_replacements(pii_rows, key, given_names), "row")
        joined.select(_rewrite_doc()).write.parquet(f"{output_path}/rewritten")
    result = spark.read.schema(df.select("doc").schema).parquet(
        output_path, recursiveFileLookup=True
    )
    return result.select("doc.*")


def _split_off_clean_rows(df: DataFrame, clean_path: str) -> DataFrame:
    """In one scan, write PII-free rows to ``clean_path`` and materialize the rest with row ids."""
    spark = df.sparkSession
    staging_path = new_scratch_table_path(df.sparkSession)
    pieces = when(size("pieces") > 1, col("pieces"))
    df = df.withColumns({"pieces": pieces, "row": monotonically_increasing_id()})
    df.withColumn("clean", isnull("pieces")).write.partitionBy("clean").parquet(
        staging_path
    )
    if storage.exists(spark, f"{staging_path}/clean=true"):
        storage.move(spark, f"{staging_path}/clean=true", clean_path)
    return spark.read.schema(df.schema).parquet(staging_path, recursiveFileLookup=True)


def _build_replacements(
    df: DataFrame, key: str | None, given_names: GivenNames
) -> DataFrame:
    """Collect the replacement strings for each ``row`` into ``new``, in mention order."""
    mentions = df.select("row", posexplode("pieces").alias("place", "piece"))
    mentions = mentions.select("row", "place", "piece.match", "piece.kind").dropna()
    mentions = materialize(
        mentions.withColumn(
            "identity", _dispatch_by_entity_type(_normalize_mention, lower("match"))
        )
    )

    entities = materialize(mentions.select(_ENTITY_KEY).distinct())
    key = _derive_key(entities) if key is None else key
    surrogates = _generate_unique_surrogates(
        entities.filter(col("kind") != GIVEN_NAME), key
    ).union(
        _permute_given_names(
            entities.filter(col("kind") == GIVEN_NAME), key, given_names
        )
    )
    rendered = _dispatch_by_entity_type(
        _render_surrogate, match_case(col("match"), col("surrogate"))
    )
    replacements = join_by_key(mentions, surrogates, _ENTITY_KEY).select(
        "row", "place", rendered.alias("new")
    )
    sorted_replacements = sort_array(collect_list(struct("place", "new")))
    return replacements.groupBy("row").agg(sorted_replacements["new"].alias("new"))


def _pieces(text: Column, given_names: GivenNames) -> Column:
    """Split the text on entity mentions and tag each mention with its ``kind``."""
    given_name = _build_alternation(" ".join(given_names.values()).split())
    title = rf"{_build_alternation(TITLES)}\.?"
    # The backreference excludes a word that is merely repeated.
    prefix = rf"{_TWO_CAPITALIZED_WORDS}{_WORD_START}(?:{title} ){{0,2}}({title}|{given_name}) (?!\1\b)"
    full_name = rf"{prefix}(?:(?:{given_name}|\p{{Lu}}\.) ){{0,2}}{SURNAME.pattern}"
    patterns = "|".join(kind.pattern for kind in REGEX_ENTITY_TYPES)

    def classify_match(match: Column) -> Column:
        kinds = {kind.name: kind.pattern for kind in REGEX_ENTITY_TYPES} | {
            GIVEN_NAME: given_name
        }
        cases = (
            when(match.rlike(f"^(?:{pattern})$"), name)
            for name, pattern in kinds.items()
        )
        return coalesce(*cases, when(match.isNotNull(), SURNAME.name))

    def split_on_mentions(names: Column) -> Column:
        name_pattern = format_string(
            r"|(?=\p{Lu})(?iu:%s)(?!\p{L})", array_join(names, "|")
        )
        name_branch = when(size(names) > 0, name_pattern).otherwise("")
        return split_with_matches(
            text, concat(lit(f"{_WORD_START}(?:{patterns}"), name_branch, lit(")"))
        )

    full_names = array_join(regexp_extract_all(text, lit(full_name), 0), " ")
    name_word = rf"(?<!\S)(?!{title} ){SURNAME.pattern}"
    name_words = regexp_extract_all(full_names, lit(name_word), 0)
    # Sort descending so that a compound name is tried before its prefix.
    pieces = let(sort_array(array_distinct(name_words), asc=False), split_on_mentions)
    return transform(
        pieces, lambda piece: piece.withField("kind", classify_match(piece.match))
    )


def _build_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join([*words, *map(str.upper, words)]) or '(?!)'})"


def _dispatch_by_entity_type(
    build_expr: Callable[[EntityType], Column], default: Column | None = None
) -> Column:
    expr = when(col("kind") == SURNAME.name, build_expr(SURNAME))
    for kind in REGEX_ENTITY_TYPES:
        expr = expr.when(col("kind") == kind.name, build_expr(kind))
    return expr.otherwise(default)


def _normalize_mention(kind: EntityType) -> Column:
    return kind.identity(col("match"))


def _render_surrogate(kind: EntityType) -> Column:
    return kind.render(col("match"), col("surrogate"))


def _derive_key(entities: DataFrame) -> str:
    digest = sha2(concat_ws(":", *_ENTITY_KEY), 256)
    parts = (
        conv(digest.substr(start, 15), 16, 10).cast("long") for start in (1, 16, 31)
    )
    return str(tuple(entities.agg(*map(bit_xor, parts)).first()))


def _permute_given_names(
    entities: DataFrame, key: str, given_names: GivenNames
) -> DataFrame:
    """Map given names through a keyed cyclic permutation within each script and gender."""
    successors = {}
    for pool in given_names.values():
        names = pool.lower().split()
        cycle = sorted(
            names, key=lambda name: hashlib.sha256(f"{key}:{name}".encode()).digest()
        )
        successors |= zip(cycle, [*cycle[1:], cycle[0]])
    lookup = from_json(lit(json.dumps(successors)), "map<string, string>")
    return entities.withColumn("surrogate", lookup[col("identity")])


def _generate_unique_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Generate a unique ``surrogate`` for each entity, retrying on collisions.

    A candidate is rejected if it is a real entity or is already assigned. If entities generate the
    same candidate in one pass, the lowest seed wins. Each pass makes more attempts than the last.
    """
    seed = sha2(concat_ws(":", lit(key), "kind", "draw", "identity"), 256)
    padding = repeat(
        right("identity", lit(1)), F.expr(f"int(draw div {_ATTEMPTS_PER_LENGTH})")
    )
    candidate = _dispatch_by_entity_type(
        lambda kind: kind.draw(concat("identity", padding), col("seed"))
    )
    # A stem that itself ends in a suffix could collide with another stem plus its preserved suffix.
    stem = col("surrogate")
    is_ambiguous = (col("kind") == SURNAME.name) & (SURNAME.identity(stem) != stem)
    real_entities = entities.toDF("kind", "surrogate")
    assigned = entities.withColumn("surrogate", col("identity")).limit(0)
    pending = entities
    for iteration in count():
        attempts = sequence(lit(iteration**3), lit((iteration + 1) ** 3 - 1))
        accepted = (
            pending.withColumn("draw", explode(attempts))
            .withColumn("seed", seed)
            .groupBy("kind", candidate.alias("surrogate"))
            .agg(F.min(struct("seed", "identity", "draw")).alias("winner"))
            .filter(~is_ambiguous)
            .join(
                real_entities.union(assigned.drop("identity")),
                ["kind", "surrogate"],
                "anti",
            )
            .groupBy("kind", "winner.identity")
            .agg(min_by("surrogate", "winner.draw").alias("surrogate"))
        )
        result = pending.join(accepted, _ENTITY_KEY, "left")
        result, pending_count = materialize_with_metrics(
            result, count_if(isnull("surrogate"))
        )
        assigned = assigned.union(result.dropna())
        if not pending_count:
            return assigned
        pending = result.filter(isnull("surrogate")).drop("surrogate")


def _rewrite_doc() -> Column:
    """Rebuild ``doc`` by interleaving the gaps in ``pieces`` with the replacements in ``new``."""
    parts = zip_with("pieces", "new", lambda piece, new: concat_ws("", piece.gap, new))
    ends = prefix_scan(
        transform(F.slice(parts, 1, size("new")), lambda part: length(part))
    )

    def build_span(end: Column, index: Column) -> Column:
        start = end - length(col("new")[index])
        return named_struct(kind=col("pieces")[index].kind, start=start, end=end)

    doc = col("doc").withField("text", array_join(parts, ""))
    return doc.withField("replaced", transform(ends, build_span)).alias("doc")
