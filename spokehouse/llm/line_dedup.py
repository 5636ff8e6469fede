"""Cross-document line deduplication using only native DataFrame operations.

Text is split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed and ASCII
letters lowercased. Lines with a short key are always kept, as are all occurrences of a line within the first
document that contains it. ``LineIndex`` lookups use only hashes and positions; the text is joined once, at the end.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from spokehouse.llm.columns import (
    fingerprint,
    row_key,
    unused_column_name,
    text_or_empty,
    with_column_evaluated_once,
)
from spokehouse.llm.line_index import LineIndex
from spokehouse.plans.materialize import materialize, create_work_folder

MIN_KEY_LENGTH = 10


def remove_repeated_lines(
    docs: DataFrame, batches: int = 4, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Deduplicate lines of at least ``min_length`` code points, keeping each in the smallest ``doc_id`` that contains it.

    Returns every row, with ``text`` set to the remaining lines and with ``n_lines`` (the original count) and
    ``n_dropped`` added. Documents are loaded into a new index in up to ``batches`` ascending id ranges. More
    batches make each step smaller without affecting the result.

    Null or empty text counts as one empty line and is left unchanged. Rows that share an id are treated as one
    document and are not deduplicated against each other. Rows with a null id form one document, ordered last.
    """
    spark = docs.sparkSession
    work_dir = create_work_folder(spark, "lines")
    index = LineIndex(spark, f"{work_dir}/index")
    boundaries = _compute_id_boundaries(docs, batches)
    batch_expr = sum(
        (
            coalesce(col("doc_id") > boundary, lit(True)).cast("int")
            for boundary in boundaries
        ),
        lit(0),
    )
    hashed_df = _hash_lines(docs, min_length).withColumn("batch", batch_expr)
    hashed_df.write.partitionBy("batch").parquet(f"{work_dir}/hashed")
    lines_df = spark.read.schema(hashed_df.schema).parquet(f"{work_dir}/hashed")
    first_seen_dfs = [
        index.add(batch_id, lines_df.where(col("batch") == batch_id))
        for batch_id in range(len(boundaries) + 1)
    ]
    return _keep_first_occurrences(
        docs, lines_df, reduce(DataFrame.union, first_seen_dfs)
    )


def remove_seen_lines(
    docs: DataFrame, index: LineIndex, batch_id: int, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Deduplicate one incremental batch like ``remove_repeated_lines``, also removing lines seen in earlier batches.

    The batch's new lines are added to ``index``. Rerunning a batch returns the same rows.
    """
    lines_df = materialize(_hash_lines(docs, min_length))
    return _keep_first_occurrences(docs, lines_df, index.add(batch_id, lines_df))


def _compute_id_boundaries(docs: DataFrame, batches: int) -> list[int]:
    if batches < 2:
        return []
    quantiles = [i / batches for i in range(1, batches)]
    return sorted(
        set(docs.agg(percentile_approx("doc_id", quantiles, 1000)).first()[0] or [])
    )


def _lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    trimmed_lines = transform(_lines(), lambda line: btrim(line, lit(whitespace)))
    keyed_df = docs.select(row_key().alias("row"), "text")
    lines_df = keyed_df.select(
        "row.*", posexplode(trimmed_lines).alias("position", "line")
    )
    # lower() is much faster than translate(), but it also lowercases non-ASCII letters.
    is_ascii = length("line") == octet_length("line")
    dedup_key = when(is_ascii, lower("line")).otherwise(
        translate("line", ascii_uppercase, ascii_lowercase)
    )
    return (
        lines_df.where(length("line") >= min_length)
        .withColumn("line_hash", fingerprint(dedup_key))
        .drop("line")
    )


def _keep_first_occurrences(
    docs: DataFrame, lines_df: DataFrame, first_seen_df: DataFrame
) -> DataFrame:
    """Rebuild each text, dropping the lines in ``lines_df`` that ``first_seen_df`` does not attribute to its document."""
    join_key, dropped_col, lines_col = (
        unused_column_name(docs, base_name) for base_name in ("key", "dropped", "lines")
    )
    # Including doc_id in the join key avoids skew by spreading a frequent line across all tasks.
    line_doc_key = struct(
        "line_hash", col("doc_id").cast("bigint").alias("doc_id")
    ).alias("claim")
    duplicates_df = lines_df.select(
        line_doc_key, "doc_id", "text_hash", "position"
    ).join(first_seen_df.select(line_doc_key), "claim", "anti")
    dropped_positions_df = duplicates_df.groupBy("doc_id", "text_hash").agg(
        collect_set("position").alias(dropped_col)
    )
    dropped_positions_df = dropped_positions_df.select(
        struct("doc_id", "text_hash").alias(join_key), dropped_col
    )

    joined_df = with_column_evaluated_once(
        docs.withColumn(join_key, row_key()).join(
            dropped_positions_df, join_key, "left"
        ),
        lines_col,
        _lines(),
    )
    retained_positions = array_except(
        sequence(lit(0), size(lines_col) - 1), dropped_col
    )
    deduplicated_text = array_join(
        transform(retained_positions, lambda position: col(lines_col)[position]), "\n"
    )
    output_columns = {
        "text": when(col(dropped_col).isNull(), col("text")).otherwise(
            deduplicated_text
        ),
        "n_lines": size(lines_col).cast("bigint"),
        "n_dropped": coalesce(array_size(dropped_col), lit(0)).cast("bigint"),
    }
    return joined_df.withColumns(output_columns).drop(join_key, dropped_col, lines_col)
