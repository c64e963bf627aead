"""PII pseudonymization with keyed surrogates, using only Spark SQL functions.

A surrogate is a deterministic function of the key, the entity and an attempt number, so every
mention of an entity gets the same surrogate without a join. A corpus-wide check finds entities
whose surrogate collides with a real entity or with another entity's surrogate, and retries them
with the next attempt number. Only those few entities are joined back. Collision resolution
shuffles and stores only keyed digests and formats, never PII.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    exists,
    explode,
    flatten,
    inline,
    length,
    lit,
    lower,
    map_from_arrays,
    map_from_entries,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tradeyard.errors import DataQualityError
from tradeyard.functions.names import column, unique_column_name
from tradeyard.llm.columns import let, text_hash, sanitize_text
from tradeyard.llm.entity_types import (
    ALPHABETS,
    GIVEN_NAMES,
    WORD_START,
    EntityType,
    Person,
    entity_types,
)
from tradeyard.operators.joins import skew_aware_join, prefilter_by_broadcast
from tradeyard.runtime.session import is_small_enough_to_broadcast
from tradeyard.runtime.workspace import Materializer, materialize, scratch_tables

SECRET_CONFIG_KEY = "spark.tradeyard.surrogates.secret"
MOST_ATTEMPTS = 40

# No mention starts with a plain lowercase word, so this lookahead rejects most words early.
_NOT_LOWERCASE_WORD = r"(?!\p{Ll}*+\s)"


def pseudonymize_pii(
    docs: DataFrame,
    *,
    key: str | None = None,
    given_names: Mapping[tuple[str, str], str] = GIVEN_NAMES,
    text: str = "text",
) -> DataFrame:
    """Replace PII in the text column and add ``entity_kinds``, each replacement's type in order.

    Covers names; street, email, IP and MAC addresses; and phone, card, account and national ID
    numbers. Across ``docs``, each entity maps to one surrogate regardless of formatting, distinct
    entities get distinct surrogates, and no surrogate equals a detected entity. The job fails if a
    format has too few values to guarantee this. When a text names a person, standalone parts of
    that name in the same text are also replaced, but are not listed in ``entity_kinds``. Texts
    without PII, including nulls, are unchanged. Ids are not used, so they may be null or duplicated.

    Args:
        key: Secret used to derive surrogates. Defaults to the ``SECRET_CONFIG_KEY`` Spark config.
            If neither is set, a hash of all texts is used, which is only as secret as the raw
            corpus and changes with it. Provide a key to keep surrogates stable across corpora.

    Texts are never truncated, empty input yields empty output, and an existing ``entity_kinds``
    column is overwritten.
    """
    secret = (
        key
        or docs.sparkSession.conf.get(SECRET_CONFIG_KEY, None)
        or _derive_key_from_content(docs, text)
    )
    pseudonymizer = _Pseudonymizer(
        hashlib.sha256(secret.encode()).digest(), given_names
    )
    content = sanitize_text(text)
    mentions = pseudonymizer.entities(content)
    with scratch_tables() as store:
        entities = transform(mentions, lambda entity: entity.dropFields("mention"))
        entities_df = docs.select(
            text_hash(text).alias("key"), inline(array_distinct(entities))
        )
        entities_df = store(entities_df.filter(col("kind").isNotNull()), "entities")
        reassigned_df = _resolve_surrogate_collisions(
            entities_df.drop("key").distinct(), pseudonymizer, store
        )
        if reassigned_df is None:
            return pseudonymizer.rewritten(
                docs, text, mentions, lit(None).cast("map<string, int>")
            )
        attempts = map_from_entries(collect_set(struct("digest", "attempt")))
        affected_df = skew_aware_join(entities_df, reassigned_df, "digest", "inner")
        attempts_df = affected_df.groupBy("key").agg(attempts.alias("moved"))
        attempts_df = materialize(attempts_df, "moved_entities")

    join_key = unique_column_name("key", docs)
    attempts_col = unique_column_name("attempts", docs)

    def rewrite_with_attempts(df: DataFrame) -> DataFrame:
        joined = skew_aware_join(
            df.withColumn(join_key, text_hash(text)),
            attempts_df.toDF(join_key, attempts_col),
            join_key,
        )
        return pseudonymizer.rewritten(joined, text, mentions, col(attempts_col)).drop(
            join_key, attempts_col
        )

    if is_small_enough_to_broadcast(attempts_df):
        return rewrite_with_attempts(docs)
    # An extra regex pass avoids shuffling texts that contain no PII.
    has_mentions = content.rlike(pseudonymizer.pattern)
    empty_kinds = array().cast("array<string>")
    unchanged_df = docs.filter(~has_mentions).withColumn("entity_kinds", empty_kinds)
    return rewrite_with_attempts(docs.filter(has_mentions)).union(unchanged_df)


class _Pseudonymizer:
    """Builds column expressions that detect entities and generate surrogates for a secret key."""

    def __init__(self, key: bytes, given_names: Mapping[tuple[str, str], str]) -> None:
        self._key = key.hex()
        self._types = entity_types(key, given_names)
        self._person = Person(key, given_names)
        combined_pattern = "|".join(kind.pattern for kind in self._types)
        self.pattern = f"{WORD_START}{_NOT_LOWERCASE_WORD}(?:{combined_pattern})"

    def entities(self, text: Column) -> Column:
        """Return ``mention, kind, shape, digest`` per match; false positives have a null kind."""

        def build_entity(mention: Column, kind: EntityType) -> Column:
            return let(
                kind.identity(mention),
                lambda identity: struct(
                    mention.alias("mention"),
                    when(kind.is_genuine(identity), kind.name).alias("kind"),
                    kind.shape(identity).alias("shape"),
                    self.digest(lit(kind.name), identity).alias("digest"),
                ),
            )

        def classify_mention(mention: Column) -> Column:
            return self._first_case(
                lambda kind: mention.rlike(f"^(?:{kind.form})$"),
                lambda kind: build_entity(mention, kind),
            )

        mentions = regexp_extract_all(text, lit(self.pattern), 0)
        return transform(mentions, classify_mention)

    def digest(self, kind: Column, identity: Column) -> Column:
        """Return the keyed hash that identifies an entity in shuffled or stored data."""
        return substring(
            sha2(concat_ws(":", lit(self._key), kind, identity), 256), 1, 32
        )

    def surrogate(self, entity: Column, attempt: Column) -> Column:
        """Generate an entity's surrogate value for the given attempt number."""
        alphabets = map_from_arrays(lit(list(ALPHABETS)), lit(list(ALPHABETS.values())))

        def sample_char(symbol: Column, position: Column) -> Column:
            choices = coalesce(alphabets[symbol], symbol)
            index = pmod(xxhash64(entity["digest"], attempt, position), length(choices))
            return substr(choices, index.cast("int") + 1, lit(1))

        shape = self._by_kind(
            entity, lambda kind: kind.widened(entity["shape"], attempt)
        )
        return let(
            array_join(transform(split(shape, ""), sample_char), ""),
            lambda filled: self._by_kind(entity, lambda kind: kind.completed(filled)),
        )

    def rewritten(
        self, docs: DataFrame, text: str, entities: Column, attempts: Column
    ) -> DataFrame:
        """Replace ``entities`` in the text; ``attempts`` maps reassigned digests to attempt numbers."""

        def build_replacement(entity: Column) -> Column:
            mention = entity["mention"]
            formatted = let(
                self.surrogate(entity, coalesce(attempts[entity["digest"]], lit(0))),
                lambda surrogate: self._by_kind(
                    entity, lambda kind: kind.written_like(mention, surrogate)
                ),
            )
            return when(entity["kind"].isNotNull(), formatted).otherwise(mention)

        def rebuild_text(replacements: Column) -> Column:
            segments = split(sanitize_text(text), self.pattern)
            return _interleave(
                self._without_short_forms(segments, col(entities_col), replacements),
                replacements,
            )

        entities_col = unique_column_name("entities", docs)
        kinds = array_compact(col(entities_col)["kind"])
        pseudonymized = let(transform(entities_col, build_replacement), rebuild_text)
        new_text = when(size(kinds) > 0, pseudonymized).otherwise(column(text))
        annotated_df = docs.withColumn(entities_col, explode(array(entities)))
        return annotated_df.withColumns({text: new_text, "entity_kinds": kinds}).drop(
            entities_col
        )

    def _without_short_forms(
        self, segments: Column, entities: Column, replacements: Column
    ) -> Column:
        """Replace standalone parts of detected person names in the segments between mentions."""

        def is_person(entity: Column) -> Column:
            return entity["kind"] == self._person.name

        def zip_name_parts(entity: Column, replacement: Column) -> Column:
            old = split(lower(entity["mention"]), " ")
            new = split(replacement, " ")
            return when(
                is_person(entity), arrays_zip(old.alias("old"), new.alias("new"))
            )

        def replace_in_segment(segment: Column, names: Column) -> Column:
            words = regexp_extract_all(segment, lit(Person.short_form), 0)
            new_words = transform(
                words, lambda word: self._person.renamed(word, names.old, names.new)
            )
            return _interleave(split(segment, Person.short_form), new_words)

        pairs = flatten(array_compact(zip_with(entities, replacements, zip_name_parts)))
        name_lookup = let(
            array_distinct(pairs),
            lambda unique_pairs: struct(
                unique_pairs["old"].alias("old"), unique_pairs["new"].alias("new")
            ),
        )
        replaced = let(
            name_lookup,
            lambda names: transform(
                segments, lambda segment: replace_in_segment(segment, names)
            ),
        )
        return when(exists(entities, is_person), replaced).otherwise(segments)

    def _by_kind(
        self, entity: Column, value_fn: Callable[[EntityType], Column]
    ) -> Column:
        return self._first_case(lambda kind: entity["kind"] == kind.name, value_fn)

    def _first_case(
        self,
        predicate: Callable[[EntityType], Column],
        value_fn: Callable[[EntityType], Column],
    ) -> Column:
        return coalesce(
            *[when(predicate(kind), value_fn(kind)) for kind in self._types]
        )


def _interleave(segments: Column, replacements: Column) -> Column:
    return array_join(
        zip_with(
            segments,
            replacements,
            lambda segment, replacement: concat_ws("", segment, replacement),
        ),
        "",
    )


def _resolve_surrogate_collisions(
    entities: DataFrame, pseudonymizer: _Pseudonymizer, store: Materializer
) -> DataFrame | None:
    """Return ``digest, attempt`` for entities whose first surrogate collides, or None if none do.

    Each attempt generates a candidate for every unassigned entity. A candidate is rejected if it
    equals a real entity or an already assigned surrogate. If several entities share a candidate,
    the one with the smallest digest gets it.
    """
    entity = struct("digest", "kind", "shape")
    candidate_digest = pseudonymizer.digest(
        col("kind"), pseudonymizer.surrogate(entity, col("attempt"))
    )
    pending = entities
    reserved_dfs = []
    reassigned_dfs = []
    for attempt in range(MOST_ATTEMPTS):
        candidates = pending.withColumn("attempt", lit(attempt)).withColumn(
            "wish", candidate_digest
        )
        candidates = store(candidates, "claims")
        reserved_dfs = reserved_dfs or [candidates.select(col("digest").alias("wish"))]
        # The empty digest sorts first, so no entity can be assigned a reserved value.
        blocked = prefilter_by_broadcast(
            reduce(DataFrame.union, reserved_dfs), candidates.select("wish"), "wish"
        )
        all_candidates = candidates.select("wish", "digest").union(
            blocked.withColumn("digest", lit(""))
        )
        min_digests = all_candidates.groupBy("wish").agg(
            F.min("digest").alias("winner")
        )
        results = store(candidates.join(min_digests, "wish"), "decided")

        is_assigned = col("winner") == col("digest")
        reserved_dfs.append(results.filter(is_assigned).select("wish"))
        if attempt:
            reassigned_dfs.append(
                results.filter(is_assigned).select("digest", "attempt")
            )
        pending = results.filter(~is_assigned).select("digest", "kind", "shape")
        if pending.isEmpty():
            return reduce(DataFrame.union, reassigned_dfs) if reassigned_dfs else None
    raise DataQualityError(
        f"{pending.count()} entities found no free surrogate of their format"
    )


def _derive_key_from_content(docs: DataFrame, text: str) -> str:
    hashes = [
        xxhash64(lit(seed), sanitize_text(text)).cast("decimal(38, 0)")
        for seed in (1, 2)
    ]
    return str(tuple(docs.agg(*map(F.sum, hashes)).first()))
