from subtally.cli import main

main()
