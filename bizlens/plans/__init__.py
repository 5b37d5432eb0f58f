"""End-to-end jobs: each reads the tables of a data folder and returns one result
DataFrame.  Jobs compose the operators; they never collect data to the driver."""
