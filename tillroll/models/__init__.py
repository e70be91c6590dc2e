"""Models trained on sales data: regression, forecasting, segmentation and recommendation."""
