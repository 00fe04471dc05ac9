"""The table preparation step as a pipeline stage.

``TablePrep`` fits, on training rows only:

* a fill value per column: the exact median of numeric columns, the most
  frequent value of text columns (smallest on ties, 'NAN' if none);
* for each text column, its distinct imputed values in binary sort order,
  whose position becomes the code (-1 for a value unseen in training);
* the mean and population deviation of every imputed, encoded column.

``TablePrepModel.transform`` is a projection inside whole-stage code
generation and scores any number of rows.  Both stages save
and load with a pipeline.  Text columns with more than ``LITERAL_CATEGORIES``
values are encoded by a join with their value table instead of a literal map.
The model holds every category, so columns of free text are no features.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiaudit.operators.prepare import imputation_values, impute, sorted_codes
from equiaudit.session import run_folder

UNSEEN_CODE = -1
LITERAL_CATEGORIES = 1000
#: Where a saved model keeps its long dictionaries.
CATEGORIES_FOLDER = "categories"


class _PrepParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric feature columns",
                        typeConverter=TypeConverters.toListString)
    textCols = Param(Params._dummy(), "textCols", "text feature columns",
                     typeConverter=TypeConverters.toListString)
    scale = Param(Params._dummy(), "scale", "z-score the prepared columns",
                  typeConverter=TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(numericCols=[], textCols=[], scale=True)


class TablePrep(Estimator, _PrepParams, DefaultParamsReadable, DefaultParamsWritable):
    """Impute, encode and scale feature columns; statistics from the fitted rows."""

    @keyword_only
    def __init__(self, *, numericCols=None, textCols=None, scale=True):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "TablePrepModel":
        numeric = self.getOrDefault(self.numericCols)
        text = self.getOrDefault(self.textCols)
        fills = imputation_values(df, numeric, text)
        imputed = impute(df.select(*numeric, *text), fills, numeric, text)
        codes, stored = _dictionaries(imputed, text)
        fitted = dict(numericCols=numeric, textCols=text, fills=json.dumps(fills), codes=json.dumps(codes), stored=stored)
        stats = {}
        if self.getOrDefault(self.scale):
            encoded = TablePrepModel(scale=False, stats="{}", **fitted).transform(df.select(*numeric, *text))
            agg = encoded.agg(*[F.avg(c).alias(f"m_{c}") for c in numeric + text],
                              *[F.stddev_pop(c).alias(f"s_{c}") for c in numeric + text]).collect()[0]
            stats = {c: [agg[f"m_{c}"], agg[f"s_{c}"]] for c in numeric + text}
        return self._copyValues(TablePrepModel(scale=self.getOrDefault(self.scale), stats=json.dumps(stats), **fitted))


def _dictionaries(df: DataFrame, text: list[str]) -> tuple[dict, str]:
    """The sorted values of each short column, and the folder that holds the tables of the others."""
    if not text:
        return {}, ""
    values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                           for c in text])).alias("e")).select("e.*").distinct()
    sizes = {r["column"]: r["n"] for r in values.groupBy("column").agg(F.count("value").alias("n")).collect()}
    short = [c for c in text if sizes.get(c, 0) <= LITERAL_CATEGORIES]
    codes = {}
    if short:
        row = df.agg(*[F.array_sort(F.collect_set(F.col(c))).alias(c) for c in short]).first()
        codes = {c: list(row[c]) for c in short}
    if len(short) == len(text):
        return codes, ""
    folder = run_folder(df.sparkSession, "categories")
    for c in text:
        if c not in codes:
            sorted_codes(df, c).write.parquet(f"{folder}/{text.index(c)}")
    return codes, folder


class _ModelWriter(DefaultParamsWriter):
    """Saves the stored dictionaries with the model, to another folder than it was loaded from."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        for place in self.instance.stored_places():
            self.sparkSession.read.parquet(f"{self.instance.getOrDefault('stored')}/{place}").write.parquet(
                f"{path}/{CATEGORIES_FOLDER}/{place}")


class _ModelReader(DefaultParamsReader):
    """Points a loaded model to the dictionaries beside it."""

    def load(self, path: str) -> "TablePrepModel":
        model = super().load(path)
        return model._set(stored=f"{path}/{CATEGORIES_FOLDER}") if model.stored_places() else model


class TablePrepModel(Model, _PrepParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted preparation: one projection over the raw columns."""

    fills = Param(Params._dummy(), "fills", "fill values as JSON", typeConverter=TypeConverters.toString)
    codes = Param(Params._dummy(), "codes", "sorted category values per text column as JSON",
                  typeConverter=TypeConverters.toString)
    stored = Param(Params._dummy(), "stored", "folder of the dictionaries of columns with many values",
                   typeConverter=TypeConverters.toString)
    stats = Param(Params._dummy(), "stats", "mean and deviation per column as JSON",
                  typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, numericCols=None, textCols=None, scale=True,
                 fills="{}", codes="{}", stored="", stats="{}"):
        super().__init__()
        self._setDefault(stored="")
        self._set(**self._input_kwargs)

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)

    def stored_places(self) -> list[int]:
        """Places, among the text columns, of those whose dictionary is a stored table."""
        codes = json.loads(self.getOrDefault(self.codes))
        return [i for i, c in enumerate(self.getOrDefault(self.textCols)) if c not in codes]

    def _transform(self, df: DataFrame) -> DataFrame:
        numeric = self.getOrDefault(self.numericCols)
        text = self.getOrDefault(self.textCols)
        fitted = self.statistics()
        fills, codes, stats = fitted["fills"], fitted["codes"], fitted["stats"]
        others = [F.col(c) for c in df.columns if c not in {*numeric, *text}]
        out = {c: F.coalesce(F.col(c).cast("double"), F.lit(fills[c]).cast("double")) for c in numeric}
        for c in text:
            filled = F.coalesce(F.col(c).cast("string"), F.lit(fills[c]))
            if c not in codes:
                table = df.sparkSession.read.parquet(f"{self.getOrDefault(self.stored)}/{text.index(c)}")
                df = df.join(table.toDF(f"_value_{c}", f"_code_{c}"), filled == F.col(f"_value_{c}"), "left")
                code = F.col(f"_code_{c}")
            else:
                code = _literal_code(filled, codes[c])
            out[c] = F.coalesce(code, F.lit(UNSEEN_CODE)).cast("double")
        if self.getOrDefault(self.scale):
            out = {c: _scaled(col, *stats[c]) for c, col in out.items()}
        return df.select(*others, *[col.alias(c) for c, col in out.items()])

    def statistics(self) -> dict:
        """The fitted fills, codes (but for the stored dictionaries), means and deviations."""
        return {"fills": json.loads(self.getOrDefault(self.fills)),
                "codes": json.loads(self.getOrDefault(self.codes)),
                "stats": json.loads(self.getOrDefault(self.stats))}


def _literal_code(value: Column, values: list[str]) -> Column:
    """Position of the value in the fitted sorted list; null when unseen."""
    if not values:
        return F.lit(None).cast("int")
    return F.element_at(F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(i))]), value)


def _scaled(col: Column, mean: float | None, dev: float | None) -> Column:
    if mean is None or dev is None:
        return F.lit(None).cast("double")
    return F.lit(0.0) if dev == 0 else (col - F.lit(mean)) / F.lit(dev)
