"""DataFrame operators: cleaning, features, joins, arg-max, top-k, sketches, text, segmentation."""
