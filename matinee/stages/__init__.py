"""Pipeline stages that turn raw files into models, metrics and exported lists, and their workspace outputs."""
