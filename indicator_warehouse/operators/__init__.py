"""DataFrame operators of each warehouse layer and its reports."""
