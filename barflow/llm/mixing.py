"""Mixing sources to target weights over fixed-length blocks of words.

Every source's words are packed end to end into blocks.  The mix is a row of
numbered slots dealt to output shards; a pseudorandom permutation of the slot
numbers draws how many slots of each shard a source fills, which is a
multinomial draw held to the sources' overall targets.  A source's own draws
go through a second permutation, over its block numbers, so that a block
comes again only when all others have come, and the drawn block numbers are
joined with the blocks.  Nothing is gathered per source, so one source may
hold any share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.work import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
#: A word and the white space before it (and after it, at the end of a text).
SPACED_WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+(?:[\x20\x09-\x0D]+\z)?"

#: Groups into which each source's documents are dealt to find their place in
#: its word stream; each is summed first, then numbered by itself.
STRETCHES = 4096

#: Draws of one source that are listed together.
RUN = 8192

#: Rounds of the permutation below.
ROUNDS = 24


def permuted(index: Column, size: Column, seed: Column) -> Column:
    """A pseudorandom permutation of 0 .. size-1 (the swap-or-not shuffle).

    Each round pairs every number with another one and swaps the pair or not
    by a hash of the pair, so it is one-to-one for any size.
    """
    def swap_or_not(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, turn), size) - x, size)
        swap = F.xxhash64(seed, turn, F.greatest(x, partner)) > 0
        return F.when(swap, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swap_or_not)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: source, source_size, target.

    ``sizes`` has one row per source: source, source_size.  Sources in order
    of their code points, null last, get ``weights`` in turn and divide
    ``share`` times all words by them.  A target stops at ``most`` times its
    source's size, and what that leaves over is shared among the others by
    weight until none is above.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.array(*map(F.lit, map(float, weights)))[(F.row_number().over(in_order) - 1) % len(weights)]
    # Sources fill up in the order of limit / weight: at each one, the level
    # is what the words left for it and all later ones come to per weight.
    filling = Window.orderBy("fills_at", F.asc_nulls_last("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    return (sizes.withColumn("weight", weight)
            .withColumn("limit", most * F.col("source_size"))
            .withColumn("fills_at", F.col("limit") / F.col("weight"))
            .withColumn("level", (share * F.sum("source_size").over(whole)
                                  - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(whole))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2,
                block_words: int = 128, shard_slots: int = 8192, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Draw a mix of all documents' words by source.

    ``share``: words of the mix as a multiple of all words.  ``most``: how
    often a word may come at most.  ``block_words``: words in a block.
    ``shard_slots``: slots of one output shard.

    Returns two tables.  ``placed`` has every document: row and copy (its
    key, also where ids repeat), doc_id, size, source_size, target.
    ``passages`` has what the mix takes: shard, slot, row, copy, first_word
    (from 0), n_words.

    A document without words (null or empty text) is placed but never taken.
    A null source is a source of its own.  Rows that repeat are mixed as
    separate documents.  An empty table gives empty results, and further
    columns of ``docs`` are not read.  Reruns over the same rows agree.
    """
    sized = checkpointed(docs.select("doc_id", "source", document_key().alias("row"),
                                     word_count(F.col("text")).alias("size")))
    targets = checkpointed(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words)))
    sized = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "row", "size", "source_no", "source_size", "target",
        F.pmod("row", F.lit(STRETCHES)).alias("stretch"))

    # Where each document starts in its source's stream of words.
    earlier = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (sized.groupBy("source_no", "stretch").agg(F.sum("size").alias("words"))
                 .select("source_no", "stretch", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset")))
    inside = (Window.partitionBy("source_no", "stretch").orderBy("row")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = checkpointed(sized.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
                          .withColumn("copy", F.row_number().over(
                              Window.partitionBy("source_no", "stretch", "row").orderBy("before")))
                          .join(stretches, ["source_no", "stretch"])
                          .withColumn("start", F.col("offset") + F.col("before")).drop("stretch", "before", "offset"))

    block = F.explode(F.sequence(F.floor(F.col("start") / block_words),
                                 F.floor((F.col("start") + F.col("size") - 1) / block_words)))
    parts = placed.filter("size > 0").select("row", "copy", "source_no", "start", "size", block.alias("block"))
    from_word = F.greatest(F.col("start"), F.col("block") * block_words)
    to_word = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.col("take"))
    # Slots unfold from a tiny plan but are as many as blocks: never broadcast them.
    slots = _slots(targets, block_words, shard_slots, seed).hint("merge")
    passages = (parts.join(slots, ["source_no", "block"])
                .select("shard", "slot", "row", "copy", (from_word - F.col("start")).alias("first_word"),
                        (to_word - from_word).alias("n_words")).filter("n_words > 0"))
    return placed.select("row", "copy", "doc_id", "size", "source_size", "target"), passages


def word_count(text: Column) -> Column:
    """Words of a text; null has none.

    Each word, with the space after it, becomes one character: no list of a
    long text's words is built.
    """
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.length(F.regexp_replace(trimmed, WORD + r"[\x20\x09-\x0D]*", "x")).cast("long")


def document_key() -> Column:
    """A number for a row of documents that depends on nothing but its values."""
    return F.xxhash64("doc_id", "source", "text")


def _slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """The mix's slots: shard, slot, source_no, block, take (words of the block).

    A source's whole passes over its blocks are followed by the words still
    missing: full blocks, and the first words of one more.  A short last
    block comes last in each pass, so the words taken equal the target.
    """
    passes = F.floor(F.col("target") / F.col("source_size"))
    ends = Window.orderBy("source_no")
    plan = (targets.filter("source_size > 0")
            .withColumn("full", F.floor(F.col("source_size") / block_words))
            .withColumn("missing", F.round(F.col("target") - passes * F.col("source_size")).cast("long"))
            .withColumn("draws", passes * F.col("blocks") + F.ceil(F.col("missing") / block_words))
            .withColumn("begin", F.sum("draws").over(ends) - F.col("draws"))
            .withColumn("slots", F.sum("draws").over(Window.partitionBy()))
            .filter("draws > 0"))
    # Unfolded in two steps, so that a large source's draws come from many tasks.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = (plan.withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("draws") - 1) / RUN))))
            .repartition(tasks, "source_no", "run"))
    draws = runs.withColumn("draw", F.explode(F.sequence(
        F.col("run") * RUN, F.least((F.col("run") + 1) * RUN, F.col("draws")) - 1)))
    turn = F.col("draw") % F.col("blocks")
    block = F.when(turn < F.col("full"), permuted(turn, F.greatest("full", F.lit(1)), seed + F.col("source_no")))
    rest = F.col("missing") % block_words
    take = F.when((F.col("draw") == F.col("draws") - 1) & (rest > 0), rest).otherwise(F.lit(block_words))
    return (draws.withColumn("slot", permuted(F.col("begin") + F.col("draw"), F.col("slots"), F.lit(seed)))
            .select(F.floor(F.col("slot") / shard_slots).alias("shard"), "slot", "source_no",
                    F.coalesce(block, turn).alias("block"), take.alias("take")))


def mixed_documents(docs: DataFrame, block_words: int = 2048, shard_slots: int = 512, **options) -> DataFrame:
    """The mix itself, as rows of ``docs``: one for each passage it takes.

    Rows come in the order of the mix: an output shard lies in one partition,
    and its passages follow its slots, so a reader gets the sources mixed as
    they were drawn.  A row keeps its document's columns; its text is the
    passage, white space inside it unchanged, and n_chars (if there is one) its
    length.  Options are those of ``mix_sources``.
    """
    _, passages = mix_sources(docs, block_words=block_words, shard_slots=shard_slots, **options)
    taken = passages.groupBy("row").agg(F.collect_list(F.struct("copy", "first_word", "n_words", "shard", "slot")).alias("taken"))
    keyed = (docs.select(F.struct("*").alias("doc"), document_key().alias("row"))
             .withColumn("copy", F.row_number().over(Window.partitionBy("row").orderBy("row"))))
    words = F.array(F.regexp_extract_all("doc.text", F.lit(SPACED_WORD), F.lit(0)))  # split once for all passages
    own = F.filter("taken", lambda part: part["copy"] == F.col("copy"))
    cut = F.flatten(F.transform(words, lambda w: F.transform(own, lambda part: F.struct(
        part["shard"].alias("shard"), part["slot"].alias("slot"),
        F.array_join(F.slice(w, part["first_word"] + 1, part["n_words"]), "").alias("passage")))))
    passages = keyed.join(taken, "row").select(F.col("doc").dropFields("text").alias("doc"), F.inline(cut))
    new = {"text": F.col("passage"), "n_chars": F.length("passage").cast("long")}
    return (passages.repartition("shard").sortWithinPartitions("shard", "slot")
            .select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns]))
