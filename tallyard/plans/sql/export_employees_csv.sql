SELECT email, full_name, practice, level, location FROM employees
