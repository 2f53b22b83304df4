"""Persist order scoring models in a warehouse. A new version replaces the old one only once it is fully written."""

from stagewise.models.delivery import DeliveryTime
from stagewise.models.risk import BreachRisk, CancellationRisk
from stagewise.sources.warehouse import Warehouse

type OrderModel = BreachRisk | CancellationRisk | DeliveryTime

MODEL_NAMES = {
    BreachRisk: "breach_risk_model",
    CancellationRisk: "cancellation_risk_model",
    DeliveryTime: "delivery_time_model",
}


def save_models(warehouse: Warehouse, *models: OrderModel) -> None:
    """Publish the models together, each under its name in ``MODEL_NAMES``."""
    with warehouse.publishing() as draft:
        for model in models:
            model.save(draft.folder(MODEL_NAMES[type(model)]))


def load_model[M: OrderModel](warehouse: Warehouse, model_cls: type[M]) -> M:
    """Load the current model of the given class. Raises ``FileNotFoundError`` if none has been saved."""
    return model_cls.load(warehouse.spark, warehouse.location(MODEL_NAMES[model_cls]))
