"""A complete salary model: encoder, regressor and data settings, stored together in one folder."""

from __future__ import annotations

import posixpath
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygauge.functions.salary import from_target
from paygauge.models.encoder import MeanPoolingEncoder, TextEncoder
from paygauge.models.head import Head
from paygauge.models.linear import LinearRegressor, UntrainedRegressor
from paygauge.models.pretrained import MODEL_FILE, PretrainedEncoder
from paygauge.models.transformer import LAYERS_TABLE, TransformerEncoder
from paygauge.models.trees import TreeRegressor
from paygauge.settings import DataSettings
from paygauge.sources.files import Location
from paygauge.sources.tables import Tables

METADATA_FILE = "model.json"
_ENCODERS = {
    encoder.kind: encoder
    for encoder in (MeanPoolingEncoder, PretrainedEncoder, TransformerEncoder)
}
_REGRESSORS = {
    regressor.kind: regressor
    for regressor in (Head, LinearRegressor, TreeRegressor, UntrainedRegressor)
}


@dataclass(frozen=True)
class SalaryModel:
    """Predicts salaries for cleaned rows. A saved model's folder is self-contained."""

    encoder: TextEncoder
    regressor: Head | LinearRegressor | TreeRegressor | UntrainedRegressor
    data: DataSettings = DataSettings()

    def __post_init__(self) -> None:
        if isinstance(self.regressor, Head):
            self.regressor.require_shape(self.encoder.width, self.data.widths)

    @classmethod
    def from_tables(
        cls,
        reader: Tables,
        settings: DataSettings = DataSettings(),
        epoch: int | None = None,
    ) -> SalaryModel:
        """Build a model from ``word_pieces`` and a row of ``head_checkpoints``, defaulting to the latest epoch."""
        return cls(
            MeanPoolingEncoder.load(reader.folder, settings.max_length),
            Head.load(reader.folder, epoch),
            settings,
        )

    @classmethod
    def load(cls, folder: Location) -> SalaryModel:
        metadata = (folder / METADATA_FILE).read_json()
        settings = DataSettings(**metadata["data"])
        encoder = _ENCODERS[metadata["encoder"]].load(folder, settings.max_length)
        return cls(encoder, _REGRESSORS[metadata["regressor"]].load(folder), settings)

    def save(self, folder: Location) -> None:
        """Save the model. The metadata file is written last, so its presence marks a complete save."""
        self.encoder.save(folder)
        self.regressor.save(folder)
        metadata = {
            "encoder": self.encoder.kind,
            "regressor": self.regressor.kind,
            "data": asdict(self.data),
        }
        (folder / METADATA_FILE).write_json(metadata)

    def params(self) -> dict[str, object]:
        """Return the model parameters to log for a run."""
        return {
            "model": self.regressor.kind,
            "encoder": self.encoder.name,
            **asdict(self.data),
        }

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` (on the training target's scale) and ``estimate`` (in the base currency)."""
        scored_df = self.regressor.predict(df, self.encoder, self.data.widths)
        return scored_df.withColumn(
            "estimate", from_target(F.col("prediction"), self.data.log_target)
        )


def load_encoder(folder: Location, settings: DataSettings) -> TextEncoder:
    """Load an encoder from a saved model, ONNX graph, ``word_pieces`` or transformer tables, in that precedence order.

    To select the transformer in a folder with several encoders, pass the path of its ``encoder_layers`` table.
    """
    parent_reader = Tables(folder.spark, posixpath.dirname(folder.path) or ".")
    if folder.uri == parent_reader.location(LAYERS_TABLE).uri:
        encoder_cls = TransformerEncoder
        folder = parent_reader.folder
    elif (folder / METADATA_FILE).exists():
        encoder_cls = _ENCODERS[(folder / METADATA_FILE).read_json()["encoder"]]
    elif (folder / MODEL_FILE).exists():
        encoder_cls = PretrainedEncoder
    else:
        reader = Tables(folder.spark, folder.path)
        has_only_layers = (
            reader.location(LAYERS_TABLE).exists()
            and not reader.location("word_pieces").exists()
        )
        encoder_cls = TransformerEncoder if has_only_layers else MeanPoolingEncoder
    return encoder_cls.load(folder, settings.max_length)


def load_model(
    folder: Location, settings: DataSettings, epoch: int | None = None
) -> SalaryModel:
    """Load a saved model with its own settings, or fall back to building one from the folder's tables."""
    if not (folder / METADATA_FILE).exists():
        return SalaryModel.from_tables(
            Tables(folder.spark, folder.path), settings, epoch
        )
    if epoch is not None:
        raise ValueError(
            "a saved model holds a single checkpoint, so no epoch can be chosen"
        )
    return SalaryModel.load(folder)
