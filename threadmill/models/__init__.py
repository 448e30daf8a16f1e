"""Text models: weight tables, batch inference, pretrained networks and training."""
