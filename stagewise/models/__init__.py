"""Models trained on historical orders: risk, delivery time, demand, segmentation and process discovery."""
