"""Word digests: the most frequent dictionary words of a text as 'word:count'.

A digest lower-cases the text, removes code blocks, splits it into word
tokens, drops numeric tokens and stop words, keeps lexicon words, counts
each word with its first position, keeps the ``k`` most frequent (ties go to
the word seen first, never the alphabet) and renders them.

Tokens are exploded next to the row that holds the text, filtered with joins
against the word lists (the planner broadcasts them when their size allows),
and counted with a partial aggregate, so the shuffle carries one row per
distinct word of a text. The words kept per text are bounded by the lexicon.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixlens.functions.text import (
    CODE_BLOCK,
    is_numeric_token,
    render_word_counts,
    strip_code_blocks,
    word_tokens,
)

TOP_K = 1000


def tokenize(df: DataFrame, id_cols, text: Column) -> DataFrame:
    """One row per word token of the lower-cased text: ``id_cols``, ``pos``, ``token``."""
    return df.select(*id_cols, F.posexplode(word_tokens(F.lower(text))).alias("pos", "token"))


def drop_numeric_tokens(tokens: DataFrame) -> DataFrame:
    return tokens.where(~is_numeric_token(F.col("token")))


def stopword_anti_join(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    return tokens.join(stopwords.select(F.col("word").alias("token")), "token", "left_anti").select(*tokens.columns)


def lexicon_semi_join(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    return tokens.join(lexicon.select(F.col("word").alias("token")), "token", "left_semi").select(*tokens.columns)


def dictionary_tokens(tokens: DataFrame, stopwords: DataFrame = None, lexicon: DataFrame = None) -> DataFrame:
    """Tokens that are not numeric, not stop words and, when a lexicon is given, known to it."""
    kept = drop_numeric_tokens(tokens)
    if stopwords is not None:
        kept = stopword_anti_join(kept, stopwords)
    if lexicon is not None:
        kept = lexicon_semi_join(kept, lexicon)
    return kept


def term_frequency(tokens: DataFrame, id_cols, pos: str = "pos") -> DataFrame:
    """Per text and distinct token: ``word``, ``n`` occurrences and ``first_pos``."""
    return tokens.groupBy(*id_cols, F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("n"), F.min(pos).alias("first_pos")
    )


def _ranked(counts: Column, k: int) -> Column:
    """The k best of an array of struct<neg_n, first_pos, word, n>, as struct<word, n>."""
    best = F.slice(F.sort_array(counts), 1, k)
    return F.transform(best, lambda t: F.struct(t["word"].alias("word"), t["n"].alias("n")))


def _rank_key():
    return F.struct(
        (-F.col("n")).alias("neg_n"), F.col("first_pos").alias("first_pos"),
        F.col("word").alias("word"), F.col("n").alias("n"),
    )


def top_k_terms(tf: DataFrame, id_cols, k: int = TOP_K) -> DataFrame:
    """One row per text and rank 1..k: word and n, by n descending then first position."""
    per_text = tf.groupBy(*id_cols).agg(_ranked(F.collect_list(_rank_key()), k).alias("terms"))
    return per_text.select(*id_cols, F.posexplode("terms").alias("rank", "t")).select(
        *id_cols, (F.col("rank") + 1).alias("rank"), "t.word", "t.n"
    )


def digest_columns(df: DataFrame, key_cols, texts: dict, stopwords=None, lexicon=None, k: int = TOP_K) -> DataFrame:
    """Add one digest column per entry of ``texts`` (output name -> text expression).

    ``key_cols`` must identify the rows of ``df``. A null text gives a null
    digest; a text with no surviving word gives ''.
    """
    names = list(texts)
    stacked = df.select(
        *key_cols,
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("field"), texts[name].alias("text")) for i, name in enumerate(names)])
        ).alias("_t"),
    ).select(*key_cols, "_t.field", F.regexp_replace(F.lower("_t.text"), CODE_BLOCK, "").alias("text"))
    tokens = stacked.where(F.col("text").isNotNull()).select(
        *key_cols, "field", F.posexplode(word_tokens(F.col("text"))).alias("_tp", "token")
    )
    tf = term_frequency(dictionary_tokens(tokens, stopwords, lexicon), [*key_cols, "field"], "_tp")
    keyed = tf.withColumn("_rk", _rank_key())
    per_row = keyed.groupBy(*key_cols).agg(
        *[
            render_word_counts(_ranked(F.collect_list(F.when(F.col("field") == i, F.col("_rk"))), k)).alias(f"_d{i}")
            for i in range(len(names))
        ]
    )
    flagged = df.select("*", *[texts[n].isNull().alias(f"_null{i}") for i, n in enumerate(names)])
    joined = flagged.join(per_row, list(key_cols), "left")
    out = [F.col(c) for c in df.columns]
    for i, name in enumerate(names):
        out.append(F.when(~F.col(f"_null{i}"), F.coalesce(F.col(f"_d{i}"), F.lit(""))).alias(name))
    return joined.select(*out)


def top_words(df: DataFrame, key_cols, text: Column, stopwords=None, lexicon=None, k: int = TOP_K, name="digest") -> DataFrame:
    """``key_cols`` and the digest of one text per row."""
    return digest_columns(df.select(*key_cols, text.alias("_text")), key_cols, {name: F.col("_text")}, stopwords, lexicon, k).select(*key_cols, name)


def ordered_pieces_digest(pieces: DataFrame, group_cols, order_cols, text: str, stopwords=None, lexicon=None, k: int = TOP_K) -> DataFrame:
    """Digest per group of the group's text pieces joined by newlines in ``order_cols`` order.

    The joined text is never built. Newlines separate tokens, so pieces are
    tokenized where they lie and positions are (piece order, token
    position). Only a code block left open at the end of a piece can reach
    into later pieces; from the first such piece of a group on, the group's
    pieces go through :func:`fixlens.operators.code_blocks.scan_tokens`,
    which follows blocks across pieces in many tasks at once.
    Before that piece the scan state is 'outside a block', so the split is exact.

    Returns ``group_cols`` and ``digest`` for groups with at least one
    surviving word; callers give other groups their own default ('').
    """
    from fixlens.operators.code_blocks import scan_tokens

    group_cols, order_cols = list(group_cols), list(order_cols)
    base = pieces.where(F.col(text).isNotNull()).select(
        *group_cols, *order_cols, F.lower(F.col(text)).alias("_low")
    ).withColumn("_ord", F.struct(*order_cols)).withColumn("_stripped", F.regexp_replace("_low", CODE_BLOCK, ""))
    open_block = F.contains(F.col("_stripped"), F.lit("{code"))
    tails = base.where(open_block).groupBy(*group_cols).agg(F.min("_ord").alias("_tail"))
    marked = base.join(tails, group_cols, "left")
    regular = marked.where(F.col("_tail").isNull() | (F.col("_ord") < F.col("_tail"))).select(
        *group_cols, "_ord", F.posexplode(word_tokens(F.col("_stripped"))).alias("_p", "token")
    )
    scanned = scan_tokens(
        marked.where(F.col("_ord") >= F.col("_tail")), group_cols, order_cols, "_low", word_tokens
    ).select(
        *group_cols, F.struct(*order_cols).alias("_ord"), "_p", "token"
    )
    tokens = regular.unionByName(scanned).select(*group_cols, "token", F.struct("_ord", "_p").alias("_tp"))
    tf = term_frequency(dictionary_tokens(tokens, stopwords, lexicon), group_cols, "_tp")
    return tf.groupBy(*group_cols).agg(
        render_word_counts(_ranked(F.collect_list(_rank_key()), k)).alias("digest")
    )
