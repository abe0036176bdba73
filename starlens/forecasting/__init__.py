"""Revenue forecasting, demand forecasting and prescriber segmentation."""
