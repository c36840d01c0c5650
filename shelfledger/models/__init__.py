"""Small models fitted with aggregations, so that training is distributed and reproducible."""
