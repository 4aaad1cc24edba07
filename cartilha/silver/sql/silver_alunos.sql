SELECT * EXCLUDE (standing) FROM student_versions WHERE standing = 1
