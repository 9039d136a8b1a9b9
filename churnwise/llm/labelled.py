"""Texts of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labels that a classifier is fitted on at most, in expectation (a few MB).
FITTED_LABELS = 200_000


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", most: int = FITTED_LABELS
) -> DataFrame:
    """Return ``<id_col>, <text_col>, <label_col>`` of documents with a label.

    Beyond ``most`` labels, about so many are picked by a hash of the id.  They
    are therefore few enough to be sent to the texts, and no text is shuffled.
    Null labels are left out and repeated ones count once.
    """
    labels = labels.select(id_col, label_col).where(F.col(label_col).isNotNull()).distinct()
    total = labels.count()
    if total > most:
        part = F.pmod(F.xxhash64(F.col(id_col), F.lit("labelled")), F.lit(1_000_000))
        labels = labels.where(part < int(1_000_000 * most / total) + 1)
    return docs.select(id_col, text_col).join(F.broadcast(labels), id_col)
