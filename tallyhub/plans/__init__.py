"""Reports: DataFrame-to-DataFrame functions over the sales and airport tables."""
