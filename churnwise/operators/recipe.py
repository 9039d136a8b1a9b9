"""The fitted feature recipe: raw customer base to model-ready columns.

``fit_recipe`` learns every statistic (fences, kept and encoded levels,
medians, selected features) from the rows it is given — the training side of
a split — and ``FeatureRecipeModel`` applies that fixed state to any table as
a Spark ML ``Transformer``, so it is saved and reloaded together with the
classifier in one ``PipelineModel``.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from churnwise.operators import features as fe
from churnwise.operators.assemble import align_schema
from churnwise.sources.schemas import CAPPED_COLUMNS
from churnwise.sources.storage import cut_lineage

RESERVED_LEVEL = "new"


@dataclass
class RecipeState:
    """Fitted statistics; ``inputs`` is the schema of the table they come from, as JSON values."""

    inputs: dict = field(default_factory=dict)
    fences: dict[str, list[float]] = field(default_factory=dict)
    kept: dict[str, list[str]] = field(default_factory=dict)
    levels: dict[str, list[str]] = field(default_factory=dict)
    medians: dict[str, float | None] = field(default_factory=dict)
    candidates: list[str] = field(default_factory=list)
    selected: list[str] = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> RecipeState:
        return RecipeState(**json.loads(text))


def engineer(base: DataFrame, state: RecipeState) -> DataFrame:
    """Cap, derive, lump and encode with fitted state (no imputation)."""
    capped = fe.cap_outliers(base, {c: tuple(v) for c, v in state.fences.items()})
    derived = fe.derive_features(capped)
    lumped = fe.lump_categories(derived, state.kept)
    return fe.dummy_encode(lumped, state.levels, reserved=RESERVED_LEVEL)


def apply_recipe(base: DataFrame, state: RecipeState, keep: tuple[str, ...] = ("id", "churn")) -> DataFrame:
    """Model-ready table: ``keep`` columns plus the selected features, imputed
    with the fitted medians.  Columns of the fitted table that ``base`` lacks
    are added as nulls; columns that it did not have are ignored."""
    kept = [k for k in keep if k in base.columns]
    eng = engineer(align_schema(base, T.StructType.fromJson(state.inputs)), state)
    imputed = fe.impute_median(eng.select(*kept, *state.candidates), state.medians)
    return imputed.select(*kept, *state.selected)


def fit_recipe(base: DataFrame, label: str = "churn", k: int | None = 30) -> RecipeState:
    """Fit every statistic of the recipe on ``base`` (labelled rows)."""
    state = RecipeState(inputs=base.schema.jsonValue())
    state.fences = {c: [lo, hi] for c, (lo, hi) in fe.fit_fences(base, CAPPED_COLUMNS).items()}
    capped = fe.cap_outliers(base, {c: tuple(v) for c, v in state.fences.items()})
    derived = fe.derive_features(capped)
    state.kept = fe.fit_lump(derived, fe.LUMPED_COLUMNS)
    lumped = fe.lump_categories(derived, state.kept)
    state.levels = fe.fit_levels(lumped, fe.ENCODED_COLUMNS)
    # Stored: medians and selection read every derived column several times.
    encoded = cut_lineage(fe.dummy_encode(lumped, state.levels, reserved=RESERVED_LEVEL))
    state.candidates = fe.numeric_columns(encoded, exclude=("id", label))
    state.medians = fe.fit_medians(encoded, state.candidates)
    imputed = fe.impute_median(encoded, state.medians)
    if k:
        state.selected = fe.fit_selection(imputed, state.candidates, label, k)
    else:
        state.selected = list(state.candidates)
    return state


class FeatureRecipeModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Applies a fitted :class:`RecipeState`; persisted as JSON in a param."""

    recipe = Param(Params._dummy(), "recipe", "fitted recipe state as JSON", typeConverter=TypeConverters.toString)

    def __init__(self, recipe: str | None = None):
        super().__init__()
        self._setDefault(recipe="{}")
        if recipe is not None:
            self._set(recipe=recipe)

    def state(self) -> RecipeState:
        return RecipeState.from_json(self.getOrDefault(self.recipe))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keep = tuple(c for c in ("id", "churn") if c in dataset.columns)
        return apply_recipe(dataset, self.state(), keep)
