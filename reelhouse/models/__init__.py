"""Models for view forecasting, like imputation, video classification and channel segmentation."""
