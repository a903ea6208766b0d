"""Post embeddings: selecting usable vectors, assembling design matrices, scaling, and encoding text."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from votecast.functions.text import clean_text
from votecast.operators.small_tables import attach_small
from votecast.session import write_stored

DEFAULT_ENCODER = "mini-encoder-v1"
DIM = 32


def usable_vectors(embeddings: DataFrame, model: str = DEFAULT_ENCODER, dim: int = DIM, extra: Sequence[str] = ()) -> DataFrame:
    """``(id, embedding)`` and ``extra`` columns: one ``model`` vector per post with exactly ``dim`` non-null values.

    Rows equal in ``(id, model)`` are copies, so repeats collapse to one row.
    """
    vec = F.col("embedding")
    return (
        embeddings.filter(
            (F.col("model") == F.lit(model))
            & vec.isNotNull()
            & (F.size(vec) == F.lit(dim))
            & F.forall(vec, lambda x: x.isNotNull())
        )
        .select("id", "embedding", *extra)
        .dropDuplicates(["id"])
    )


def attach_embeddings(latest_posts: DataFrame, embeddings: DataFrame, columns: Sequence[str] = ("id", "ups")) -> DataFrame:
    """Latest post rows that have a usable vector, with the vector as ``embedding``."""
    return latest_posts.select(*columns).join(usable_vectors(embeddings), "id")


def embedding_names(dim: int = DIM) -> list[str]:
    return [f"embed_{i}" for i in range(dim)]


def design_matrix(frame: DataFrame, meta_columns: Sequence[str] = (), dim: int = DIM) -> DataFrame:
    """Add ``features`` (``array<double>``: the vector then ``meta_columns``) and ``feature_names``."""
    names = embedding_names(dim) + [f"meta_{c}" for c in meta_columns]
    values = F.concat(
        F.transform(F.col("embedding"), lambda x: x.cast("double")),
        F.array(*[F.col(c).cast("double") for c in meta_columns]) if meta_columns else F.array().cast("array<double>"),
    )
    return frame.withColumn("features", values).withColumn(
        "feature_names", F.array(*[F.lit(n) for n in names])
    )


def max_abs_scale(frame: DataFrame, col: str = "embedding", out: str = "scaled", dim: int = DIM) -> DataFrame:
    """Divide each of ``dim`` positions by its largest absolute value over ``frame`` (kept where 0).

    The per-position maxima are one partial aggregation producing one short array.
    """
    maxima = frame.agg(
        F.array(*[F.max(F.abs(F.col(col)[i].cast("double"))) for i in range(dim)]).alias("_m")
    )
    scaled = attach_small(frame, maxima, [], "inner").withColumn(
        out,
        F.transform(
            F.col(col),
            lambda x, i: F.when(F.col("_m")[i] == 0, x.cast("double")).otherwise(x.cast("double") / F.col("_m")[i]),
        ),
    )
    return scaled.drop("_m")


class EncoderUnavailable(RuntimeError):
    """An encoder cannot be created where texts are encoded, so the caller may choose another way."""


def require_encoder(spark: SparkSession, encoder_factory: Callable[[], Callable[[list[str]], np.ndarray]]) -> None:
    """Raise ``EncoderUnavailable`` if an encoder cannot be created and used in a task; tried on one text."""

    def attempt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _ in batches:
            try:
                encoder_factory()(["text"])
            except Exception as error:
                yield pd.DataFrame({"problem": [f"{type(error).__name__}: {error}"]})

    problem = spark.range(1).repartition(1).mapInPandas(attempt, "problem string").first()
    if problem:
        raise EncoderUnavailable(problem["problem"])


def embed_texts(
    frame: DataFrame,
    encoder_factory: Callable[[], Callable[[list[str]], np.ndarray]],
    text_col: str = "body",
    out: str = "embedding",
    batch_size: int = 32,
    normalize: bool = False,
) -> DataFrame:
    """Add one float vector per text from a sentence encoder, in Arrow batches.

    ``encoder_factory`` is called once per partition (the UDF iterates over a partition's Arrow
    batches) and returns a function that maps a list of texts to an ``(n, d)`` array; texts are
    encoded ``batch_size`` at a time. With ``normalize`` each vector is scaled to unit L2 norm
    (zero vectors stay zero).
    """
    @F.pandas_udf(ArrayType(FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        enc = encoder_factory()
        for texts in batches:
            items = texts.fillna("").tolist()
            chunks = [np.asarray(enc(items[i:i + batch_size]), dtype=np.float32) for i in range(0, len(items), batch_size)]
            mat = np.vstack(chunks) if chunks else np.zeros((0, 0), dtype=np.float32)
            if normalize and len(mat):
                norms = np.linalg.norm(mat, axis=1, keepdims=True)
                mat = np.where(norms > 0, mat / np.where(norms > 0, norms, 1), mat)
            yield pd.Series([row.astype(np.float32) for row in mat], dtype=object)

    return frame.withColumn(out, encode(F.col(text_col)))


def encode_every_text(
    frame: DataFrame,
    encoder_factory: Callable[[], Callable[[list[str]], np.ndarray]],
    text_col: str = "body",
    batch_size: int = 32,
) -> DataFrame:
    """``frame`` with an ``embedding`` for each row, stored; or ``EncoderUnavailable`` if the encoder fails anywhere.

    An encoder fails if it cannot be created, raises an error on a text, or gives values that are not finite or
    vectors of different lengths. Tasks pass the reason on as data, so a failing encoder is not tried again and
    a lost executor is not taken for one.
    """
    @F.pandas_udf("embedding array<float>, problem string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, problem = None, None
        for texts in batches:
            items, vectors = texts.fillna("").tolist(), []
            try:
                encoder = encoder if encoder or problem else encoder_factory()
                for i in range(0, 0 if problem else len(items), batch_size):
                    found = np.asarray(encoder(items[i:i + batch_size]), dtype=np.float32)
                    if not np.isfinite(found).all():
                        raise ValueError("the encoder gave values that are not finite")
                    vectors.extend(found)
            except Exception as error:
                problem = f"{type(error).__name__}: {error}"
            yield pd.DataFrame({"embedding": [None] * len(items) if problem else vectors, "problem": [problem] * len(items)})

    encoded, _ = write_stored(frame.withColumn("encoded", encode(F.col(text_col))).select(*frame.columns, "encoded.*"), "encoded")
    shortest, longest, problem = encoded.agg(F.min(F.size("embedding")), F.max(F.size("embedding")), F.max("problem")).first()
    if problem or shortest != longest:
        raise EncoderUnavailable(problem or f"the encoder gave vectors of {shortest} to {longest} values")
    return encoded.drop("problem")


class HashingEncoder:
    """A deterministic stand-in encoder: signed feature hashing of lower-cased word tokens.

    It is not a semantic model; it gives pipelines a real, reproducible vector per text when no
    trained encoder is available, and makes tests independent of downloaded weights.
    """

    def __init__(self, dim: int = DIM):
        self.dim = dim

    def __call__(self, texts: list[str]) -> np.ndarray:
        import re
        import zlib

        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for r, t in enumerate(texts):
            for tok in re.findall(r"\w\w+", t.lower()):
                h = zlib.crc32(tok.encode("utf-8"))
                out[r, h % self.dim] += 1.0 if (h >> 16) & 1 else -1.0
        return out


def embedding_status(posts: DataFrame, embeddings: DataFrame, model: str = DEFAULT_ENCODER) -> DataFrame:
    """``(id, retrieved_utc, action)``: the latest snapshot of each post, and whether its vector still fits.

    ``action`` is ``missing`` without a usable vector, ``changed`` if the cleaned text differs from that of the
    last snapshot scraped before the vector was computed (or none was), else ``kept``. Only digests of the
    texts are shuffled.
    """
    snapshots = posts.select("id", "retrieved_utc", F.sha2(clean_text("body"), 256).alias("digest")).distinct()
    dated = usable_vectors(embeddings, model, extra=["embedded_at"]).select("id", "embedded_at")
    seen = F.col("retrieved_utc") <= F.unix_micros("embedded_at") / 1_000_000
    latest, encoded = F.max_by("digest", "retrieved_utc"), F.max_by("digest", F.when(seen, F.col("retrieved_utc")))
    action = F.when(F.max("embedded_at").isNull(), "missing").when(latest.eqNullSafe(encoded), "kept").otherwise("changed")
    return snapshots.join(dated, "id", "left").groupBy("id").agg(F.max("retrieved_utc").alias("retrieved_utc"), action.alias("action"))


def refreshed_embeddings(posts: DataFrame, embeddings: DataFrame, status: DataFrame,
                         encoder_factory: Callable[[], Callable[[list[str]], np.ndarray]], model: str = DEFAULT_ENCODER) -> DataFrame:
    """The table of vectors with new ones for posts whose ``status`` is not ``kept``; all others stay as they are."""
    due = status.where("action <> 'kept'").select("id", "retrieved_utc")
    texts = posts.join(due, ["id", "retrieved_utc"]).select("id", "retrieved_utc", clean_text("body").alias("text")).dropDuplicates(["id"])
    at = F.greatest(F.current_timestamp(), F.timestamp_seconds("retrieved_utc")).alias("embedded_at")
    new = embed_texts(texts, encoder_factory, "text").select("id", F.lit(model).alias("model"), "embedding", at)
    replaced = due.select("id", F.lit(model).alias("model"))
    return embeddings.join(replaced, ["id", "model"], "left_anti").select(*new.columns).unionByName(new)
