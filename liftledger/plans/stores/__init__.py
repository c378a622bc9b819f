"""Alternative storage layouts: by month and session, by trainee, and with former trainees stored separately."""
