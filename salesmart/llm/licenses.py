"""Detect the licence of every file in a directory tree using only built-in Spark expressions.

Licence files and the legal headers of other files are matched to templates by the cosine similarity
of their TF-IDF vectors over unigrams and bigrams. The vectors are stored as sparse tables, so dot
products are computed by joining on the term. A file that declares no licence inherits one from the
nearest ancestor folder that has a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.batches import text_or_empty
from salesmart.llm.license_templates import PROPRIETARY, default_templates
from salesmart.operators.frames import materialize, create_small_df, unused_column_name
from salesmart.operators.joins import balanced_lookup

UNRECOGNISED = "NOASSERTION"
MAX_TEMPLATE_BYTES = 16 * 1024 * 1024

_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/.]*)?(\.(md|txt|rst|lesser))?$"
)
# Word stems that identify legal text, and those that specifically indicate a licence grant.
_LEGAL_CUES = "(?i)licen|copyright|rights reserved|permission|warrant|distribut"
_GRANT_CUES = "(?i)licen|permission|redistribut"
# A line that is blank or contains only comment markers and horizontal rules.
_PARAGRAPH_BREAK = r"\n[ \t\r#/*;%=-]*+\n"
# Delimiters for comment blocks (a line plus the comment lines after it), lines and sentences.
_PART_BREAKS = (r"\n(?![ \t]*(#|//|\*|--|;|%))", r"\n", r"(?<=[.!?])\s")
_RESULT_COLUMNS = ("license", "license_score", "license_origin", "license_path")


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_score: float = 0.5,
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Detect each file's licence, dropping the text column and adding or replacing these columns:

    - `license` and `license_score`: the best template's licence and its cosine similarity;
    - `license_origin`: `license_file`, `header` or `inherited`;
    - `license_path`: the file that declares the licence.

    Every legal sentence, line, comment block, paragraph and run of paragraphs anywhere in a file is
    a candidate notice, as is the full text of a licence file. Each file gets its best match, with
    "All rights reserved" used only if no other licence matches. A licence file that matches no
    template gets `NOASSERTION`, which is inherited like any licence. If a folder has several
    licence files, the best match is used, with ties going to the last name alphabetically. All four
    columns are null if no licence applies.

    Null text is treated as empty. A file with a null path can only match by header. Duplicate rows
    get identical results. `templates` has `license` and `text` columns and defaults to a list of
    common licences.
    """
    if templates is None:
        template_rows = default_templates()
        templates = create_small_df(
            files.sparkSession, template_rows, "license string, text string"
        )
    temp_suffixes = ("key", "folder", "notice", "own", "above")
    key_col, folder_col, notice_col, declared_col, inherited_col = (
        unused_column_name(files) + suffix for suffix in temp_suffixes
    )
    path = F.col(path_col).cast("string")
    is_license_file = F.coalesce(path.rlike(_LICENSE_FILE), F.lit(False))
    text = text_or_empty(text_col)
    full_text = F.when(is_license_file, F.array(text)).otherwise(F.array())
    digest = F.when(F.size(notice_col) > 0, F.md5(F.to_json(notice_col)))
    scanned = materialize(
        files.withColumn(
            notice_col, F.array_union(full_text, extract_legal_passages(text))
        )
        .withColumns({key_col: digest, folder_col: _parent_folder(path)})
        .drop(text_col, *_RESULT_COLUMNS)
    )

    passages = (
        scanned.select(key_col, notice_col).toDF("file", "passages").dropna().distinct()
    )
    notices = passages.select(
        "file",
        F.posexplode(_extract_candidate_notices(F.col("passages"))).alias(
            "part", "text"
        ),
    )
    notices = notices.select(F.struct("file", "part").alias("id"), "text")
    match = F.struct("score", "license")
    matches = (
        match_templates(notices, templates)
        .where(F.col("score") >= min_score)
        .groupBy(F.col("id.file").alias(key_col))
        .agg(
            F.max_by(match, F.struct(F.col("license") != PROPRIETARY, match)).alias(
                declared_col
            )
        )
    )
    unmatched = F.struct(
        F.lit(0.0).alias("score"), F.lit(UNRECOGNISED).alias("license")
    )
    declared = balanced_lookup(
        scanned.drop(notice_col), materialize(matches), key_col, spread_by=[path_col]
    )
    declared = declared.withColumn(
        declared_col,
        F.coalesce(declared_col, F.when(is_license_file, unmatched)).withField(
            "path", path
        ),
    )

    folder_licenses = (
        declared.where(is_license_file).groupBy(folder_col).agg(F.max(declared_col))
    )
    inherited = _find_nearest_licensed_ancestor(
        scanned.select(folder_col).distinct(), folder_licenses
    ).toDF(folder_col, inherited_col)
    resolved = F.coalesce(declared_col, inherited_col)
    origin = (
        F.when(is_license_file, "license_file")
        .when(F.isnotnull(declared_col), "header")
        .when(F.isnotnull(inherited_col), "inherited")
    )
    return (
        balanced_lookup(
            declared, inherited, folder_col, probe=scanned, spread_by=[path_col]
        )
        .withColumns(
            dict(
                zip(
                    _RESULT_COLUMNS,
                    [resolved.license, resolved.score, origin, resolved.path],
                )
            )
        )
        .drop(key_col, folder_col, declared_col, inherited_col)
    )


def extract_legal_passages(text: Column) -> Column:
    """Extract all runs of consecutive paragraphs that mention licences or rights."""
    paragraphs = F.split(text, _PARAGRAPH_BREAK)
    masked = F.transform(paragraphs, lambda p: F.when(_is_legal(p), p).otherwise(""))
    # Each masked paragraph leaves two consecutive paragraph breaks.
    passages = F.split(F.array_join(masked, "\n\n"), r"\n{4,}")
    return F.when(_is_legal(text), F.filter(passages, _is_legal)).otherwise(F.array())


def match_templates(notices: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the best-matching `license` and its `score` for each notice (`id`, `text`).

    Notices that share no term with any template are omitted. Terms are weighted by 1 + ln(count)
    times their IDF over the templates, so a notice's score does not depend on other notices. Ties
    go to the last licence alphabetically.
    """
    templates = templates.select("license", "text").dropna().distinct()
    n_templates, total_bytes = templates.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    if (total_bytes or 0) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"the templates exceed the {MAX_TEMPLATE_BYTES} bytes that are broadcast"
        )

    def compute_idf(doc_freq: Column) -> Column:
        return 1 + F.log((1 + n_templates) / (1 + doc_freq))

    template_id = F.struct("license", F.xxhash64("text").alias("wording"))
    template_terms = _term_frequencies(
        templates.select(template_id.alias("id"), "text")
    )
    template_terms = template_terms.withColumn(
        "idf", compute_idf(F.count("*").over(Window.partitionBy("term")))
    )
    posting = F.struct(F.col("id").alias("template"), F.col("weight").alias("factor"))
    by_term = _l2_normalize(template_terms).groupBy("term", "idf")
    postings = by_term.agg(F.collect_list(posting).alias("postings"))
    notice_terms = _term_frequencies(notices).join(
        F.broadcast(postings), "term", "left"
    )
    return (
        _l2_normalize(
            notice_terms.withColumn("idf", F.coalesce("idf", compute_idf(F.lit(0))))
        )
        .select("id", "weight", F.inline("postings"))
        .groupBy("id", "template")
        .agg(F.round(F.sum(F.col("weight") * F.col("factor")), 6).alias("score"))
        .groupBy("id")
        .agg(F.max(F.struct("score", "template.license")).alias("best"))
        .select("id", "best.license", "best.score")
    )


def _is_legal(text: Column) -> Column:
    return text.rlike(_LEGAL_CUES)


def _extract_candidate_notices(passages: Column) -> Column:
    """Return candidate notices at every granularity, from all passages combined to sentences.

    Short candidates keep surrounding text from diluting a brief notice's score. Long candidates
    capture a full licence text, whose fragments alone would match a related licence equally well.
    """

    def split_paragraph(paragraph: Column) -> Column:
        segments = F.concat(*(F.split(paragraph, pattern) for pattern in _PART_BREAKS))
        legal_segments = F.filter(segments, _is_legal)
        # Do not match "rights reserved" in isolation when the paragraph also grants a licence.
        grant_segments = F.filter(
            legal_segments,
            lambda s: s.rlike(_GRANT_CUES) | ~s.rlike("(?i)rights reserved"),
        )
        return F.when(paragraph.rlike(_GRANT_CUES), grant_segments).otherwise(
            legal_segments
        )

    combined = F.array_join(passages, "\n\n")
    paragraphs = F.filter(F.split(combined, _PARAGRAPH_BREAK), _is_legal)
    blocks = F.array_join(F.filter(F.split(combined, _PART_BREAKS[0]), _is_legal), "\n")
    all_segments = F.flatten(F.transform(paragraphs, split_paragraph))
    return F.array_distinct(
        F.concat(F.array(combined, blocks), passages, paragraphs, all_segments)
    )


def _term_frequencies(texts: DataFrame) -> DataFrame:
    """Compute log-scaled unigram and bigram frequencies for each text.

    Texts are repartitioned by id once, to avoid shuffling the far more numerous term rows.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with(
        "words", next_words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    return (
        texts.repartition("id")
        .withColumn("words", words)
        .select(
            "id", F.explode(F.concat("words", F.array_compact(bigrams))).alias("term")
        )
        .groupBy("id", "term")
        .agg((1 + F.log(F.count("*"))).alias("tf"))
    )


def _l2_normalize(terms: DataFrame) -> DataFrame:
    weight = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(weight**2).over(Window.partitionBy("id")))
    return terms.withColumn("weight", weight / norm)


def _parent_folder(path: Column) -> Column:
    """Return the normalized parent folder with a leading slash, or an empty string for the root."""
    return F.regexp_replace(
        F.regexp_replace(F.concat(F.lit("/"), path), "/+", "/"), "/[^/]*$", ""
    )


def _find_nearest_licensed_ancestor(
    folders: DataFrame, folder_licenses: DataFrame
) -> DataFrame:
    """Map each folder to the licence match of its nearest licensed ancestor, including itself."""
    depths = F.sequence(F.lit(1), F.size(F.split("folder", "/")))
    ancestors = (
        folders.toDF("folder")
        .withColumn("depth", F.explode(depths))
        .withColumn("ancestor", F.expr("substring_index(folder, '/', depth)"))
    )
    folder_licenses = materialize(folder_licenses.toDF("ancestor", "finding"))
    matched = balanced_lookup(
        ancestors, folder_licenses, "ancestor", "inner", spread_by=["folder"]
    )
    return materialize(
        matched.groupBy("folder").agg(F.max_by("finding", "depth").alias("finding"))
    )
