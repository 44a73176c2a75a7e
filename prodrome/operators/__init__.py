"""DataFrame transformations that turn raw records into labelled datasets."""
