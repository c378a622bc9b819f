"""Reports, named views and the coach panel."""
