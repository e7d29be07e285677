"""Reading the log datasets: hour windows, declared schemas, catalogs and text inputs."""
