"""The factor model, its training and hyperparameter tuning."""

from shelfrank.training.model import Design, FactorModel, InvalidModelError
from shelfrank.training.params import Params
from shelfrank.training.sharding import Sharding
from shelfrank.training.warp import WarpTrainer

__all__ = [
    "Design",
    "FactorModel",
    "InvalidModelError",
    "Params",
    "Sharding",
    "WarpTrainer",
]
