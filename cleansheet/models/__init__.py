"""Rating, estimation and recommendation models fitted on a data extract."""
