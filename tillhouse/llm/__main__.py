from tillhouse.llm.cli import main

main()
