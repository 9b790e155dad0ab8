"""Detect the license of each file in a collection of repositories, in pure Spark SQL."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from cartwright.functions.arrays import bind_once
from cartwright.llm.corpus import select_texts
from cartwright.llm.license_matching import TemplateIndex, extract_terms
from cartwright.llm.license_templates import PROPRIETARY_LICENSE, TEMPLATES
from cartwright.operators.joins import lookup, salted_lookup
from cartwright.sources.scratch import materialize, release

# Assigned to license files that match no template.
UNKNOWN_LICENSE = "LicenseRef-Unknown"

# Uppercase file names may have any suffix. Other names must not look like source files.
_LICENSE_FILE_PATTERN = (
    r"^(?:[A-Z0-9]+[-_.])?(?:(?:UN)?LICEN[CS]E|COPYING|COPYRIGHT)(?:[-_.\dv].*)?$"
    r"|(?i)^(?:(?:un)?licen[cs]e|copying|copyright)(?:[-_][\w-]+(?:\.\d+)*)?"
    r"(?:\.(?:apache|bsd|gpl|lesser|lgpl|lib|mit))?(?:\.(?:markdown|md|rst|txt))?$"
)
_LICENSE_REFERENCE_PATTERN = (
    r"\b(?:LICEN[CS]E|COPYING)\b|(?i)\blicen[cs]e[\s#/*]++file\b"
)

_SPDX_ID_PATTERN = r"\(*+[A-Za-z0-9]++(?:[-.:][A-Za-z0-9]++)*+\+?\)*+"
_SPDX_TAG_PATTERN = rf"SPDX-License-Identifier:\h*+({_SPDX_ID_PATTERN}(?:\h++(?i:AND|OR|WITH)\h++{_SPDX_ID_PATTERN})*+)"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.8,
) -> DataFrame:
    """Detect the license of each file.

    Returns ``doc_id``, ``repo``, ``path``, ``license``, ``cosine``, ``origin`` and ``stated_in``
    for each input row. Besides the document columns, ``files`` needs ``repo`` and a slash-separated
    ``path``. Texts are matched against ``templates`` as described in ``TemplateIndex``. The first
    applicable rule determines a file's license:

    1. A license file whose full text matches gets that license, even if it mentions others.
    2. A file with SPDX tags gets their expressions verbatim, joined by AND, with a null cosine.
    3. The matching passage that shares the most terms with its best template is used, so a license
       takes precedence over the "All rights reserved" within it. Ties go to the higher cosine, and
       then to the identifier that sorts first. If only that phrase matches and the file references
       a license file, rule 5 takes precedence.
    4. Any other license file, even an empty one, gets ``UNKNOWN_LICENSE``.
    5. A file inherits from the license file in its nearest ancestor directory. If there are
       several, the first by path is used, with ``UNKNOWN_LICENSE`` files sorted last.

    ``origin`` is ``license_file``, ``header`` or ``inherited``. If no license is found, all license
    columns are null. Files with a null repo or path neither inherit nor propagate a license.
    Duplicate input rows produce duplicate output rows.
    """
    index = TemplateIndex(files.sparkSession, templates, min_cosine)
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    is_license_file = col("is_license_file")
    text = col("text")
    file_name = substring_index(coalesce("path", lit("")), "/", -1)
    prepared_files = materialize(
        select_texts(files, col("repo").cast("string"), col("path").cast("string"))
        .withColumn(
            "directory", F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0)))
        )
        .withColumn("is_license_file", file_name.rlike(_LICENSE_FILE_PATTERN))
        .withColumn("tag", _extract_spdx_expression(text))
        .withColumn("terms", when(~is_license_file, extract_terms(text)))
        .withColumn("text", when(is_license_file | index.has_sign("terms"), text))
        .withColumn("has_pointer", text.rlike(_LICENSE_REFERENCE_PATTERN))
        .withColumn("digest", sha2(concat(is_license_file.cast("string"), text), 256))
        .drop("terms")
    )
    matches = _match_texts(prepared_files.filter(text.isNotNull()), index)

    def to_license_struct(identifier: Column | str, cosine: Column | str) -> Column:
        fields = struct("path", identifier, cosine)
        return fields.cast("struct<path: string, license: string, cosine: double>")

    declared_license = (
        when(col("is_whole"), to_license_struct("license", "cosine"))
        .when(col("tag") != "", to_license_struct("tag", lit(None)))
        .when(col("license").isNotNull(), to_license_struct("license", "cosine"))
        .when(is_license_file, to_license_struct(lit(UNKNOWN_LICENSE), lit(None)))
    )
    file_metadata = prepared_files.drop("text")
    file_licenses = materialize(
        salted_lookup(file_metadata.filter("digest IS NOT NULL"), matches, "digest")
        .unionByName(file_metadata.filter("digest IS NULL"), allowMissingColumns=True)
        .withColumn("own", declared_license)
        .select(
            "doc_id",
            "repo",
            "path",
            "directory",
            "is_license_file",
            "has_pointer",
            "own",
        )
    )
    release(prepared_files, matches)

    directory_key = struct("repo", "directory").alias("folder")
    inherited_licenses = _resolve_inherited_licenses(file_licenses).select(
        directory_key, "inherited"
    )
    prefer_inherited = (
        (col("own.license") == PROPRIETARY_LICENSE)
        & col("has_pointer")
        & ~is_license_file
    )
    is_inherited = col("inherited").isNotNull() & (
        col("own").isNull() | prefer_inherited
    )
    effective_license = when(is_inherited, col("inherited")).otherwise(col("own"))
    origin = (
        when(is_inherited, "inherited")
        .when(is_license_file, "license_file")
        .when(col("own").isNotNull(), "header")
    )
    return salted_lookup(
        file_licenses.select("*", directory_key), inherited_licenses, "folder"
    ).select(
        "doc_id",
        "repo",
        "path",
        effective_license["license"].alias("license"),
        effective_license["cosine"].alias("cosine"),
        origin.alias("origin"),
        effective_license["path"].alias("stated_in"),
    )


def _extract_spdx_expression(text: Column) -> Column:
    """Join a text's distinct SPDX expressions with AND; return an empty string if it has none."""

    def join_tags(tags: Column) -> Column:
        def format_operand(tag: Column) -> Column:
            needs_parens = (size(tags) > 1) & tag.contains(" ")
            return when(needs_parens, concat(lit("("), tag, lit(")"))).otherwise(tag)

        return array_join(transform(tags, format_operand), " AND ")

    return bind_once(
        array_distinct(regexp_extract_all(text, lit(_SPDX_TAG_PATTERN), 1)), join_tags
    )


def _match_texts(texts: DataFrame, index: TemplateIndex) -> DataFrame:
    """Materialize the best match per ``digest``: ``license``, ``cosine`` and ``is_whole``."""
    license_texts = materialize(
        texts.filter("is_license_file").select("digest", "text").distinct()
    )
    license_terms = license_texts.select("digest", extract_terms(col("text"))).toDF(
        "key", "terms"
    )
    full_text_matches = materialize(
        index.best_matches(license_terms).withColumnRenamed("key", "digest")
    )

    other_texts = texts.filter("NOT is_license_file").select("digest", "text")
    passages = index.passages(
        other_texts.union(license_texts.join(full_text_matches, "digest", "anti"))
    )
    passages = materialize(
        passages.withColumn("key", sha2(array_join("terms", " "), 256))
    )
    passage_matches = index.best_matches(passages.select("key", "terms").distinct())
    sort_key = struct(-col("n_shared"), -col("cosine"), "license")
    matches = materialize(
        salted_lookup(passages.drop("terms"), passage_matches, "key", "inner")
        .groupBy("digest")
        .agg(min_by(struct("license", "cosine"), sort_key).alias("match"))
        .select("digest", "match.*", lit(False).alias("is_whole"))
        .union(full_text_matches.select("digest", "license", "cosine", lit(True)))
    )
    release(license_texts, full_text_matches, passages)
    return matches


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Find the ``inherited`` license of each directory with files by joining on ancestor paths."""
    precedence = struct(col("own.license") == UNKNOWN_LICENSE, "own")
    directory_licenses = (
        files.filter("is_license_file")
        .groupBy("repo", col("directory").alias("ancestor"))
        .agg(min_by("own", precedence).alias("inherited"))
    )
    ancestors = (
        files.select("repo", "directory")
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), array_size("directory"))))
        .withColumn("ancestor", F.slice("directory", 1, col("depth")))
    )
    return (
        lookup(ancestors, directory_licenses, ["repo", "ancestor"], "inner")
        .groupBy("repo", "directory")
        .agg(max_by("inherited", "depth").alias("inherited"))
    )
