from contactflow.cli import main

main()
