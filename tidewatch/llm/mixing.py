"""Sampling documents so that their tokens meet target shares of sources, languages and topics.

Documents are summed into cells (source, language, topic).  Iterative
proportional fitting rakes the cells' token weights: it scales them to the
target of one dimension after another until all targets hold.  Each cell then
gets the number of copies of its documents that yields its weight in
expectation: whole copies of each, and one more of those drawn by a hash of
their ids.  So cells with fewer tokens than their weight asks for are repeated, up to a
limit under which the raking itself keeps; ``reached_targets`` tells which targets that
leaves unmet.
Everything is DataFrame operations; the documents themselves are read twice and
never shuffled for the raking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.components import stored
from tidewatch.sources.tables import table_path

DIMENSIONS = ("source", "lang", "topic")
FLATTENING = 0.5
"""Targets are the corpus's own token shares to this power, so small sources and languages gain weight."""
TOKEN_SHARE = 0.5
"""The sample's expected tokens as a share of the corpus."""
MAX_COPIES = 4.0
"""No document is expected more often than this in the sample; models gain little from further repeats."""
TOLERANCE = 1e-4
MAX_ROUNDS = 50


def text_form() -> Column:
    """The form of ``text`` as a stand-in for its topic: table, shouted, symbols or prose."""
    return F.expr("CASE WHEN contains(text, ' | ') THEN 'table' WHEN contains(text, '!! ') THEN 'shouted' "
                  "WHEN text RLIKE '[#$%&*]{3}' THEN 'symbols' ELSE 'prose' END")


def flattened_targets(cells: DataFrame, power: float = FLATTENING) -> DataFrame:
    """``(dimension, value, share)``: each value's token share to a power, summing to 1 in each dimension."""
    sides = [cells.groupBy(F.lit(d).alias("dimension"), F.col(d).alias("value")).agg(F.sum("tokens").alias("tokens"))
             for d in DIMENSIONS]
    values = sides[0].unionByName(sides[1]).unionByName(sides[2])
    sized = values.withColumn("size", F.pow(F.col("tokens").cast("double"), F.lit(power)))
    return sized.join(sized.groupBy("dimension").agg(F.sum("size").alias("all")), "dimension").select(
        "dimension", "value", F.when(F.col("all") > 0, F.col("size") / F.col("all")).otherwise(0.0).alias("share"))


def rake(cells: DataFrame, targets: DataFrame, tolerance: float = TOLERANCE, max_rounds: int = MAX_ROUNDS,
         max_gain: float = float("inf")) -> DataFrame:
    """``cells`` with ``weight``: their share of the tokens after fitting to ``targets``.

    ``cells`` has the dimensions and ``tokens``; ``targets`` has ``dimension,
    value, share``.  A value without a target gets weight 0; targets of
    values that no cell has are left out and the others scaled up.  Targets
    that contradict each other are met as far as ``max_rounds`` allow, the
    last dimension exactly.  No cell's weight exceeds ``max_gain`` times its
    share of the tokens: what it cannot take goes to other cells that share
    its values, and weights sum to less than 1 where no cell can take it.
    """
    tokens = cells.agg(F.sum("tokens")).first()[0] or 1
    most = F.lit(float("inf")) if max_gain == float("inf") else F.col("tokens") * F.lit(max_gain / tokens)
    for d in DIMENSIONS:
        wanted = targets.where(F.col("dimension") == d).select(F.col("value").alias("_value"), F.col("share").alias(f"want_{d}"))
        cells = cells.join(wanted, F.col(d).eqNullSafe(F.col("_value")), "left").drop("_value").fillna(0.0, [f"want_{d}"])
    cells = stored(cells.withColumn("weight", F.col("tokens").cast("double")), "cells")
    last = None
    for _ in range(max_rounds):
        gaps = []
        for d in DIMENSIONS:
            now = F.sum("weight").over(Window.partitionBy(d))
            cells = cells.withColumn("_now", now).withColumn(f"gap_{d}", F.abs(F.col("_now") - F.col(f"want_{d}")))
            cells = cells.withColumn("weight", F.when(F.col("_now") > 0, F.col("weight") * F.col(f"want_{d}") / F.col("_now"))
                                     .otherwise(0.0)).drop("_now")
            gaps.append(F.max(f"gap_{d}"))
        cells = stored(cells.withColumn("weight", F.least("weight", most)), "cells")
        widest = cells.agg(F.greatest(*gaps)).first()[0]
        cells = cells.drop(*[f"gap_{d}" for d in DIMENSIONS])
        if widest is None or widest <= tolerance or (last is not None and abs(last - widest) < tolerance / 100):
            break
        last = widest
    total = cells.agg(F.sum("weight")).first()[0] or 1.0
    return cells.select(*DIMENSIONS, "tokens", F.least(F.col("weight") / F.lit(total), most).alias("weight"))


def reached_targets(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``reached``: the share of the weight of raked ``cells`` that each value has in the end."""
    total = cells.agg(F.sum("weight")).first()[0] or 1.0
    reached = [cells.groupBy(F.lit(d).alias("_dimension"), F.col(d).alias("_value")).agg((F.sum("weight") / F.lit(total)).alias("reached"))
               for d in DIMENSIONS]
    same = (F.col("dimension") == F.col("_dimension")) & F.col("value").eqNullSafe(F.col("_value"))
    return targets.join(reached[0].unionByName(reached[1]).unionByName(reached[2]), same, "left").select(
        "dimension", "value", "share", F.coalesce("reached", F.lit(0.0)).alias("reached"))


def sampling_rates(cells: DataFrame, token_share: float = TOKEN_SHARE) -> DataFrame:
    """``cells`` with ``copies``, so that the expected tokens are ``token_share`` of all, dealt by ``weight``.

    ``copies`` is the expected number of times that each document is drawn;
    it is over 1 where a cell has fewer tokens than its weight asks for.
    """
    budget = token_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    return cells.withColumn("copies", F.when(F.col("tokens") > 0, F.col("weight") * budget / F.col("tokens")).otherwise(0.0))


def mix(docs: DataFrame, topic: Column | None = None, targets: DataFrame | None = None,
        token_share: float = TOKEN_SHARE, seed: int = 0, max_copies: float = MAX_COPIES) -> DataFrame:
    """The sampled rows of ``docs`` with ``topic``, ``n_tokens`` and ``copies``, the expected number of draws of each.

    A row stands in the result as often as it was drawn, ``max_copies`` times
    (rounded up) at most.  Where targets would need more, the sample is
    smaller than ``token_share`` and falls short of them.

    ``docs`` has ``doc_id, text, source, lang``; ``topic`` defaults to
    ``text_form()`` and ``targets`` to the corpus's flattened shares.  Nulls
    in a dimension are a value of their own.  Texts without words have no
    tokens and are never drawn.  Repeated rows are drawn together; columns
    of ``docs`` that are named like the three added ones are replaced.
    """
    docs = docs.withColumn("topic", text_form() if topic is None else topic)
    docs = docs.withColumn("n_tokens", F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long"))
    cells = stored(docs.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens")), "mix-cells")
    raked = rake(cells, flattened_targets(cells) if targets is None else targets, max_gain=max_copies / token_share)
    rates = sampling_rates(raked, token_share)
    rates = stored(rates.select(*[F.col(d).alias(f"_{d}") for d in DIMENSIONS], "copies"), "mix-rates")
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "n_tokens", F.lit(seed)), 11) / F.lit(float(1 << 53))
    same_cell = [docs[d].eqNullSafe(rates[f"_{d}"]) for d in DIMENSIONS]
    drawn = (docs.drop("copies").join(rates, same_cell[0] & same_cell[1] & same_cell[2])
             .withColumn("_drawn", (F.floor("copies") + (draw < F.col("copies") - F.floor("copies")).cast("int")).cast("int"))
             .where((F.col("n_tokens") > 0) & (F.col("_drawn") > 0)))
    return drawn.withColumn("_drawn", F.explode(F.expr("sequence(1, _drawn)"))).drop("_drawn", *[f"_{d}" for d in DIMENSIONS])


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A sample of ``documents`` with flattened shares of sources, languages and text forms."""
    drawn = mix(spark.read.parquet(table_path(sf_dir, "documents")))
    return drawn.select("doc_id", *DIMENSIONS, "n_tokens", "copies")
