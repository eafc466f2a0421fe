"""Lead conversion scoring, so that sales can prioritise the recent leads most likely to convert."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.marketing.gold import CONVERTED
from larder.operators.scoring import train_and_score
from larder.session import materialize

# Interaction types, as normalised in the silver table.
CONTACT_TYPES = ("ligacao", "email", "whatsapp", "visita", "reserva", "reclamacao")


def score_lead_conversion(
    leads: DataFrame, interactions: DataFrame, since: date
) -> DataFrame:
    """Score leads that entered on or after ``since`` using a model trained on earlier leads.

    The features are the lead's traffic source and its interaction counts, in total and per type.
    Counts are log-transformed so that the walk-in lead, an extreme outlier, does not dominate the model.
    """
    count_exprs = {
        "contacts": F.count("*"),
        **{kind: F.count_if(F.col("tipo") == kind) for kind in CONTACT_TYPES},
    }
    features = interactions.groupBy("id_lead").agg(
        *[F.log1p(expr).alias(name) for name, expr in count_exprs.items()]
    )
    is_converted = F.col("status") == CONVERTED
    labelled = leads.select(
        "id_lead", "data_entrada", "fonte", is_converted.cast("int").alias("label")
    )
    dataset = materialize(
        labelled.join(features, "id_lead", "left").fillna(0.0, list(count_exprs)),
        "lead-cases",
    )
    is_recent = F.col("data_entrada") >= since
    scored = train_and_score(
        dataset.filter(~is_recent), dataset.filter(is_recent), ["fonte", *count_exprs]
    )
    return scored.select("id_lead", "label", "score")
