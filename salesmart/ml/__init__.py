"""Machine learning on sales with MLlib: examples, classifiers, metrics, tuning and segmentation."""
