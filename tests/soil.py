"""Load the soil tables as NumPy arrays for comparison with the brute-force reference implementations."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from dustline.jobs.soil_models import ASSAYS, MOISTURE_COVARIATES
from tests.brute_force import Samples


def load(data_dir: str, table: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/{table}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    return pdf.sort_values("sample_id", ignore_index=True)


def to_sorted_pandas(df: DataFrame, key: str = "sample_id") -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(key, ignore_index=True)


def moisture(
    pdf: pd.DataFrame, outcome: str = "moisture", covariates=MOISTURE_COVARIATES
) -> Samples:
    return Samples(
        pdf[["x_m", "y_m"]].to_numpy(),
        pdf[list(covariates)].to_numpy(),
        pdf[outcome].to_numpy(),
    )


def load_ph_samples(data_dir: str, ranges: tuple[float, float]) -> Samples:
    pdf = load(data_dir, "soil_profiles").dropna()
    coords = pdf[["x_m", "y_m", "elevation_m"]].to_numpy()
    return Samples(coords, pdf[list(ASSAYS)].to_numpy(), pdf.ph.to_numpy(), ranges)
