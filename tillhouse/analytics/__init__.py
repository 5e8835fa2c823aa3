"""Sales analytics: approximate aggregations, account linking, revenue forecasting and customer segmentation."""
