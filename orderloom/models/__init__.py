"""Models trained on order history: risk, demand, segmentation, recommendations and price bands."""
